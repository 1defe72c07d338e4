"""Five-stage pipeline from raw documents to packed training sequences, built on ``landfall.llm``.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.tables import read_table
from landfall.llm import jaccard_join, jobs, pseudonyms, quality, repeats
from landfall.llm.frames import checkpoint_dataframe


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, with thresholds certified on the ``labels`` table."""
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove remaining duplicate substrings of at least 200 bytes. No document is dropped."""
    return repeats.remove_repeats(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms using the session's pseudonymization key."""
    return pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, pack them into 2048-token sequences and return each chunk's position."""
    return jobs.packing_report(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("pii", pseudonymize),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_dataframe(stage(spark, docs, sf_dir))
    return docs
