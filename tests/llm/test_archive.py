"""Tests for byte-exact WARC round trips through files and the archive. All captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.llm import warc
from landfall.llm.archive import Archive
from landfall.operators import skew
from landfall.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, to_multiset, get_physical_plan, settings

CAPTURES_SCHEMA = "url string, html string, captured_at string, number bigint"
RECORDS_SCHEMA = "warc_header binary, http_header binary, payload binary"
NOON = "2025-01-01T12:00:00Z"


def record(warc_type, http_header, payload):
    content_type = b"application/http" if http_header else b"text/plain"
    content_length = len(http_header + payload)
    fields = (
        b"warc-type:  %s\r\nX-Odd: \xff\r\ncontent-type: %s\r\ncontent-length: %d\r\n"
        % (warc_type, content_type, content_length)
    )
    return b"WARC/1.0\r\n" + fields + b"\r\n", http_header, payload


THIRD_PARTY_RECORDS = [
    record(b"warcinfo", b"", b"software: none\r\n\r\n"),
    record(b"request", b"GET / HTTP/1.1\r\n\r\n", b""),
    record(b"response", b"HTTP/1.0 200 OK\nA: b\n\n", bytes(range(256))),
    record(b"response", b"HTTP/1.1 404 Gone\r\n\r\n", bytes(range(256))),
    record(b"resource", b"", b"\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\n"),
]


def warc_field(name):
    return warc.header_field(F.col("warc_header"), name)


def make_responses(spark, rows):
    return warc.build_response_records(
        documents(spark, rows, CAPTURES_SCHEMA), {"Number": F.col("number")}
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzipped"])
def test_third_party_records_round_trip_with_deduplicated_payloads(
    spark, tmp_path, root, pack
):
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(pack(b"".join(parts) + b"\r\n\r\n") for parts in THIRD_PARTY_RECORDS)
    )
    archive = Archive.open(spark, root)
    for _ in range(2):
        archive.add(warc.read_warc(spark, str(tmp_path / "crawl.warc")))

    assert_same_rows(archive.records(), THIRD_PARTY_RECORDS * 2)
    assert_same_rows(
        spark.read.parquet(f"{root}/payloads"),
        {(hashlib.sha256(row[2]).hexdigest(), row[2]) for row in THIRD_PARTY_RECORDS},
    )


def test_writes_one_gzip_member_per_record(spark, root):
    texts = [*EDGE_CASE_TEXTS, "<p>" * 6_000_000]
    records_df = make_responses(
        spark,
        [
            ("http://example.org/a b\r\nWARC-Type: x", text, NOON, n)
            for n, text in enumerate(texts)
        ],
    )
    warc.write_warc(records_df, root, records_per_file=2)

    members = []
    for remaining in map(Path.read_bytes, Path(root).glob("*.warc.gz")):
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(
        b"".join(parts) + b"\r\n\r\n" for parts in to_multiset(records_df)
    )

    result_df = warc.read_warc(spark, root)
    payloads = [(text or "").encode() for text in texts]
    assert_same_rows(result_df, records_df)
    assert_same_rows(
        result_df.select(
            warc_field("WARC-Type"), warc_field("WARC-Payload-Digest"), "payload"
        ),
        [
            (
                "response",
                f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}",
                data,
            )
            for data in payloads
        ],
    )


def test_duplicate_nonempty_payloads_become_revisits_of_preferred_response(spark, root):
    captures = [
        ("u1", "shared", NOON, 1),
        ("u3", "shared", NOON, 3),
        (None, "shared", None, None),
        ("u4", "own", NOON, 4),
    ]
    archive = Archive.open(spark, root)
    archive.add(
        make_responses(
            spark, [*captures, captures[0], ("u5", None, NOON, 5), ("u6", "", NOON, 6)]
        )
    )
    warc.write_warc(
        archive.deduplicated(warc_field("Number").cast("int"), min_bytes=1),
        f"{root}/out",
    )

    result_df = warc.read_warc(spark, f"{root}/out")
    assert_same_rows(
        result_df.select(
            warc_field("WARC-Target-URI"),
            warc_field("WARC-Type"),
            warc_field("WARC-Refers-To-Target-URI"),
            "payload",
        ),
        [
            *[("u1", "revisit", "u3", b"")] * 2,
            ("about:blank", "revisit", "u3", b""),
            ("u3", "response", None, b"shared"),
            ("u4", "response", None, b"own"),
            ("u5", "response", None, b""),
            ("u6", "response", None, b""),
        ],
    )


def test_shuffles_only_headers_and_broadcasts_hot_payloads(spark, root, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 50)
    records = [record(b"resource", b"", b"%d" % max(n, 100)) for n in range(150)]
    Archive.open(spark, root, buckets=5).add(
        create_small_dataframe(spark, records, RECORDS_SCHEMA)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        restored_df = Archive.open(spark, root).records()
        plan = get_physical_plan(restored_df)
        assert (
            plan.count("Exchange hashpartitioning"),
            plan.count("BroadcastHashJoin"),
        ) == (1, 1)
        assert_same_rows(restored_df, records)


def test_payload_digest_mismatch_raises(spark, root):
    archive = Archive.open(spark, root)
    archive.add(
        create_small_dataframe(
            spark, [record(b"resource", b"", b"true")], RECORDS_SCHEMA
        )
    )
    payload_file = next(
        path
        for path in Path(root).glob("payloads/*.parquet")
        if pq.read_metadata(path).num_rows
    )
    corrupted_table = pq.read_table(payload_file).set_column(1, "payload", [[b"false"]])
    pq.write_table(
        corrupted_table, payload_file.with_name(f"forged-{payload_file.name}")
    )
    with pytest.raises(Exception, match="no intact payload"):
        archive.records().collect()


@pytest.mark.parametrize(
    "content",
    [b"".join(THIRD_PARTY_RECORDS[2])[:-9], b"<html>\r\n\r\n"],
    ids=["cut off", "not WARC"],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match="broken.warc holds a damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_archive_has_no_records_and_nulls_become_empty_bytes(spark, root):
    archive = Archive.open(spark, root)
    archive.add(make_responses(spark, []))
    warc.write_warc(archive.records(), f"{root}/out")
    assert warc.read_warc(spark, f"{root}/out").isEmpty()

    archive.add(create_small_dataframe(spark, [(None, None, None)], RECORDS_SCHEMA))
    assert_same_rows(archive.records(), [(b"", b"", b"")])
