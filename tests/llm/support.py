"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "digest",
    "size",
    "count",
    "blob",
    "stratum",
    "scores",
    "spans",
    "kept",
    "data",
    "ids",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\0 nul\0byte",
    "naïve café 漢字 😀😀 e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE} break\N{LINE SEPARATOR} \N{IDEOGRAPHIC SPACE}\n\x85 \x1c end  ",
    "it's   we'll\n\n\n'S <|endoftext|> 12345",
)


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer vocabulary."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghilmnorstué") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to texts, and add edge-case texts, a duplicate row, an id with two texts, and null and boundary ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, random_text(901, 60)),
        (None, random_text(902, 60)),
        (None, None),
        (-(2**63), random_text(903, 60)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )
