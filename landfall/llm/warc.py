"""Build, read and write WARC 1.1 records.

Each row stores a record's exact bytes in three binary columns: ``warc_header`` (including its terminating blank
line), ``http_header`` (likewise, or empty if the block is not an HTTP message) and ``payload``.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import let
from landfall.llm.batches import split_batches
from landfall.storage.files import change_suffix

RECORD_PARTS = ("warc_header", "http_header", "payload")
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLOCK_BYTES = 2**22
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


def build_response_records(
    captures: DataFrame, extra_fields: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build a response record from each row's ``url``, ``html`` and ``captured_at`` (a WARC-Date string).

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Characters that would break a header
    line are percent-encoded. Record IDs are derived from the content, so duplicate rows produce identical records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length(payload),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Date": F.col("captured_at"),
        "WARC-Target-URI": _escape_header_value(
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(payload)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        **{
            name: _escape_header_value(value.cast("string"))
            for name, value in (extra_fields or {}).items()
        },
    }
    parts = captures.select(
        _format_header_lines(fields).alias("fields"),
        http_header.alias("http_header"),
        payload.alias("payload"),
    )
    response_fields = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": _record_id(F.col("fields")),
        "Content-Length": F.length("http_header").cast("bigint") + F.length("payload"),
    }
    return parts.select(
        _build_header("WARC/1.1", response_fields, F.col("fields")).alias(
            "warc_header"
        ),
        "http_header",
        "payload",
    )


def build_revisit_header(
    warc_header: Column, http_header: Column, original_header: Column
) -> Column:
    """Convert a response header to a revisit header that refers to the record with ``original_header``."""
    revisit_fields = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": header_field(original_header, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": header_field(original_header, "WARC-Target-URI"),
        "WARC-Refers-To-Date": header_field(original_header, "WARC-Date"),
        "Content-Length": F.length(http_header),
    }
    stale_lines_pattern = (
        r"(?id)\A.*\n|(?<=\n)(?:WARC-Type|WARC-Block-Digest|Content-Length):.*\n|\r\n\z"
    )
    return _build_header(
        "WARC/1.1",
        revisit_fields,
        F.regexp_replace(warc_header.cast("string"), stale_lines_pattern, ""),
    )


def header_field(header: Column, name: str) -> Column:
    """Return the value of the first header field matching ``name`` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract(
        header.cast("string"), rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 of ``data`` in uppercase base32, the format used for WARC digests."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(
            F.concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(F.sha1(data), hex_to_base32)


def write_warc(
    records: DataFrame,
    location: str,
    records_per_file: int = 5000,
    compression_level: int = 1,
) -> None:
    """Write records to a new directory of ``.warc.gz`` files, with one gzip member per record.

    Spark's text writer creates and commits the files, so this works on any file system and tolerates task retries.
    Files are renamed only after the commit, so a ``.warc.gz`` file is always complete.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "record", _BLOCK_BYTES):
            members = (
                zlib.compress(record, compression_level, _GZIP_FRAMING)
                for record in block["record"].to_numpy(False)
            )
            yield pa.record_batch({"member": list(map(_strip_trailing_zero, members))})

    members = records.select(
        F.concat(*RECORD_PARTS, F.lit(RECORD_END)).alias("record")
    ).mapInArrow(compress, "member binary")
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(location, compression="none", lineSep="\0")
    change_suffix(records.sparkSession, location, ".txt", ".warc.gz")


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each file is read by one task; a corrupt file raises an error."""
    files = spark.read.format("binaryFile").load(location).select("path", "content")
    return files.mapInArrow(
        _parse_files, ", ".join(f"{part} binary" for part in RECORD_PARTS)
    )


def _format_header_lines(fields: Mapping[str, Column]) -> Column:
    """Format the non-null fields as header lines."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _build_header(
    first_line: str, fields: Mapping[str, Column], *extra_lines: Column
) -> Column:
    return F.concat(
        F.lit(f"{first_line}\r\n"),
        _format_header_lines(fields),
        *extra_lines,
        F.lit("\r\n"),
    ).cast("binary")


def _escape_header_value(value: Column) -> Column:
    for character in "\0\t\n\r ":
        value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return value


def _record_id(content: Column) -> Column:
    """Derive a version 8 UUID (the version for custom hashes) from ``content``."""
    return F.regexp_replace(
        F.sha2(content, 256),
        "(.{8})(.{4})(.{3})(.{3})(.{12}).+",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as the row separator.

    The last byte is the most significant byte of the record's size, so it is zero for records under 16 MiB.
    For larger records, an empty member is appended first.
    """
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", wbits=_GZIP_FRAMING)
    )[:-1]


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for record in _parse_records(
                _open_stream(content.as_buffer()), path.as_py()
            ):
                buffered_records.append(record)
                buffered_bytes += sum(map(len, record))
                if buffered_bytes >= _BLOCK_BYTES:
                    yield pa.record_batch(
                        list(zip(*buffered_records, strict=True)), RECORD_PARTS
                    )
                    buffered_records, buffered_bytes = [], 0
    if buffered_records:
        yield pa.record_batch(list(zip(*buffered_records, strict=True)), RECORD_PARTS)


def _open_stream(content: pa.Buffer) -> BinaryIO:
    return io.BufferedReader(
        pa.input_stream(content, "gzip" if content[:2] == _GZIP_MAGIC else None), 2**16
    )


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes, bytes]]:
    while line := stream.readline():
        lines = [line]
        while line not in (b"\r\n", b"") and lines[0].startswith(b"WARC/"):
            lines.append(line := stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"\n(?i:Content-Length):[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path} holds a damaged WARC record that begins with {header[:80]!r}"
            )
        is_http = re.search(rb"\n(?i:Content-Type:[ \t]*application/http)", header)
        empty_line = is_http and re.search(rb"\n\r?\n", block)
        payload_offset = empty_line.end() if empty_line else 0
        yield header, block[:payload_offset], block[payload_offset:]
