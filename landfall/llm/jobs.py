"""Predefined jobs that run the corpus operators on the tables in a directory and return reports.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Reports contain
digests instead of large outputs, which makes it cheap to compare two runs or two systems.
"""

from __future__ import annotations

import logging
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import evaluate_once
from landfall.jobs.tables import read_table, resolve_storage_root
from landfall.llm import (
    bpe,
    jaccard_join,
    language,
    packing,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
    top_k,
    warc,
)
from landfall.llm.archive import Archive
from landfall.llm.frames import shuffle_cleanup, checkpoint_dataframe
from landfall.storage import files

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.landfall.pseudonym.secret"
# Public placeholder key. Pseudonyms generated with it provide no protection.
TRIAL_PSEUDONYM_KEY = "landfall trial key"

PAGE_ID_FIELD = "Landfall-Page-ID"
# The pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def pack_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the placement of each piece."""
    return packing_report(read_table(spark, folder, "documents"), tokenizer_dir)


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, similarity threshold 0.8)."""
    return jaccard_join.find_similarity_classes(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality metrics against per-language cutoffs calibrated on the labels."""
    return quality.evaluate_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ).verdicts


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing all repeated passages of at least 200 bytes."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.find_repeated_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on two thirds of the documents, predict every document's language, and flag the holdout set."""
    documents = read_table(spark, folder, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.predict(
        documents, language.train(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def scan_secrets(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """List the secrets in each document. Reruns with the same ``root`` scan only new texts."""
    findings = secret_scan.scan(
        read_table(spark, folder, "documents"), resolve_storage_root(spark, root)
    ).findings
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return findings.select(
        "place.doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and the kinds of PII that were replaced."""
    pseudonymized = evaluate_once(
        pseudonyms.replace_personal_data(F.col("text"), pseudonym_key(spark))
    )
    df = read_table(spark, folder, "documents").select(
        "doc_id", pseudonymized.alias("new")
    )
    return df.select(
        "doc_id",
        "new.text",
        F.size("new.kinds").cast("bigint").alias("n_replaced"),
        "new.kinds",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbors of each vector whose id is a multiple of 100."""
    quantized = evaluate_once(top_k.quantize(F.col("embedding"), 1024))
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def encode_and_decode(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded text."""
    ranks = bpe.read_ranks(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return bpe.round_trip(read_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store all pages in a content-addressed archive, export deduplicated WARC files, and report their contents.

    Among pages with identical HTML, the one with the largest id becomes the ``response`` record and the rest
    become ``revisit`` records. ``root`` must not already exist.
    """
    root = resolve_storage_root(spark, root)
    files.require_absent(spark, root)
    pages = read_table(spark, folder, "pages").withColumn(
        "captured_at", F.lit(UNKNOWN_CAPTURE_TIME)
    )
    archive = Archive.open(spark, f"{root}/archive")
    archive.add(warc.build_response_records(pages, {PAGE_ID_FIELD: F.col("page_id")}))

    def get_header(name: str) -> Column:
        return warc.header_field(F.col("warc_header"), name)

    page_id = get_header(PAGE_ID_FIELD).cast("bigint").alias("page_id")
    with shuffle_cleanup(spark):
        warc.write_warc(archive.deduplicated(precedence=page_id), f"{root}/warc")
    payload_summary = F.struct(
        F.length("payload").cast("bigint").alias("bytes"),
        warc.base32_sha1(F.col("payload")).alias("digest"),
    )
    records = checkpoint_dataframe(
        warc.read_warc(spark, f"{root}/warc").select(
            page_id,
            get_header("WARC-Type").alias("record_type"),
            F.coalesce(
                get_header("WARC-Refers-To"), get_header("WARC-Record-ID")
            ).alias("response_id"),
            payload_summary.alias("payload"),
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "response_id", "page_id AS holder", "payload"
    )
    return (
        records.drop("payload")
        .join(responses.distinct(), "response_id", "left")
        .selectExpr(
            "page_id",
            "payload.bytes AS payload_bytes",
            "payload.digest AS payload_digest",
            "record_type",
            "if(record_type = 'revisit', holder, NULL) AS refers_to",
        )
    )


def packing_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's placement in the packed sequences and a CRC-32 of its token ids."""
    pieces = packing.tokenize_into_pieces(
        documents, _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session's ``PSEUDONYM_KEY_SETTING``, falling back to the trial key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s isn't set, so pseudonyms use the public trial key", PSEUDONYM_KEY_SETTING
    )
    return TRIAL_PSEUDONYM_KEY


def read_specification_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, a job's DuckDB reference query over views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
