"""Command-line interface: ``python -m landfall <command>``. Results go to stdout, progress to stderr."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from landfall.errors import InvalidNameError, LandfallError
from landfall.functions.seeded import DEFAULT_SEED
from landfall.functions.text import format_header
from landfall.jobs import all_jobs
from landfall.operators.preview import PREVIEW_ROWS, preview_lines
from landfall.plans.audit import verify_run
from landfall.plans.load import load, open_run, resume
from landfall.plans.run import Run
from landfall.sources.model import Resource, Source
from landfall.sources.synthetic import demo_source
from landfall.storage.parquet import write_parquet
from landfall.storage.scratch import stage


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except (LandfallError, AnalysisException) as error:
        cause = f": {error.__cause__}" if error.__cause__ else ""
        print(f"error: {error}{cause}", file=sys.stderr)
        return 1


def _cmd_demo(arguments: argparse.Namespace) -> None:
    """Generate the demo source, load it and preview it."""
    run = load(
        _get_spark_session(),
        demo_source(arguments.size, arguments.seed),
        arguments.root,
    )
    _print_preview(run, PREVIEW_ROWS)
    print(run.summary())


def _cmd_load(arguments: argparse.Namespace) -> None:
    """Load a source as a new run and print its summary."""
    run = load(
        _get_spark_session(),
        _source(arguments),
        arguments.root,
        publish=arguments.publish,
        run_id=arguments.run_id,
    )
    print(run.summary())


def _cmd_resume(arguments: argparse.Namespace) -> None:
    """Resume an interrupted run and print its summary."""
    print(
        resume(
            _get_spark_session(), _source(arguments), arguments.root, arguments.run_id
        ).summary()
    )


def _cmd_verify(arguments: argparse.Namespace) -> int:
    """Compare a run with its source; exit with 1 if any table differs."""
    run = _open_run_from_args(arguments)
    findings_df = stage(verify_run(run, _source(arguments)))
    _print_rows(findings_df.orderBy("position"), len(run.table_names))
    return 0 if findings_df.filter("status = 'mismatch'").isEmpty() else 1


def _cmd_preview(arguments: argparse.Namespace) -> None:
    """Show a few rows of each table of a run."""
    _print_preview(_open_run_from_args(arguments), arguments.limit)


def _cmd_sql(arguments: argparse.Namespace) -> None:
    """Query the tables of a run."""
    _output_result(
        _open_run_from_args(arguments).sql(
            arguments.query, _parse_parameters(arguments)
        ),
        arguments,
    )


def _cmd_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of tables."""
    job = all_jobs()[arguments.name]
    parameters = _parse_parameters(arguments)
    options = list(inspect.signature(job).parameters)[2:]
    if not set(parameters) <= set(options):
        raise InvalidNameError(
            f"the parameters of {arguments.name} are: {', '.join(options) or 'none'}"
        )
    _output_result(job(_get_spark_session(), arguments.folder, **parameters), arguments)


def _cmd_jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:<27}{job.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    root_parser, run_parser, source_parser, limit_parser, result_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    root_parser.add_argument("root", help="the storage root")
    run_parser.add_argument("run_id")
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="MODULE:FUNCTION", help="a function that returns a Source"
    )
    source_group.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        metavar="NAME=PATH",
        help="a Parquet table",
    )
    limit_parser.add_argument(
        "--limit", type=int, default=PREVIEW_ROWS, help="rows to show"
    )
    result_parser.add_argument(
        "--param",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    result_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(
        prog="landfall", description="Generate, load, publish and verify tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    demo_parser = add_command("demo", _cmd_demo, root_parser)
    demo_parser.add_argument(
        "--size", type=int, default=10, help="purchases to generate"
    )
    demo_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    load_parser = add_command("load", _cmd_load, root_parser, source_parser)
    load_parser.add_argument(
        "--publish", nargs="+", metavar="NAME", help="the tables to publish, in order"
    )
    load_parser.add_argument("--run-id")
    add_command("resume", _cmd_resume, root_parser, run_parser, source_parser)
    add_command("verify", _cmd_verify, root_parser, run_parser, source_parser)
    add_command("preview", _cmd_preview, root_parser, run_parser, limit_parser)
    add_command(
        "sql", _cmd_sql, root_parser, run_parser, limit_parser, result_parser
    ).add_argument("query")
    job_parser = add_command("job", _cmd_job, limit_parser, result_parser)
    job_parser.add_argument("name", choices=list(all_jobs()), metavar="name")
    job_parser.add_argument("folder")
    add_command("jobs", _cmd_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()


def _open_run_from_args(arguments: argparse.Namespace) -> Run:
    return open_run(_get_spark_session(), arguments.root, arguments.run_id)


def _source(arguments: argparse.Namespace) -> Source:
    if arguments.source:
        return pkgutil.resolve_name(arguments.source)()
    return Source(
        [Resource.of_parquet(name, location) for name, location in arguments.table]
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _parse_parameters(arguments: argparse.Namespace) -> dict[str, object]:
    return {name: _parse_parameter_value(text) for name, text in arguments.param}


def _parse_parameter_value(text: str) -> object:
    """Parse the value as JSON (e.g. a number, boolean or null), falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        print(
            f"wrote {write_parquet(df, arguments.output).row_count} rows to {arguments.output}"
        )
    else:
        _print_rows(df, arguments.limit)


def _print_rows(df: DataFrame, limit: int) -> None:
    print(format_header(df.schema), *preview_lines(df, limit), sep="\n")


def _print_preview(run: Run, limit: int) -> None:
    print(*(row.line for row in sorted(run.preview(limit).collect())), sep="\n")
