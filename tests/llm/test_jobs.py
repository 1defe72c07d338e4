"""Tests for the built-in jobs and pipeline against Python or SQL references, using sample tables plus edge cases."""

import hashlib
import math
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.jobs.tables import read_table
from landfall.llm import bpe, jobs
from landfall.llm.frames import checkpoint_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    tokenizer_file,
    with_edge_case_rows,
)
from tests.llm.test_bpe import expected_ids
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters, edited
from tests.llm.test_quality import BASE_COLUMNS, compute_base_metrics
from tests.llm.test_repeats import brute_force_spans
from tests.support import assert_same_rows, assert_same_table, to_multiset, query

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 10**6 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "labels": [{"doc_id": 10**6}],
    "pages": [
        {"page_id": 10**6 + n, "html": html}
        for n, html in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[2:5]])
    ],
    "embeddings": [
        {"vec_id": -100 * n, "embedding": [x] * 64}
        for n, x in enumerate([None, math.inf, 0.0, 0.1], 1)
    ],
}


def write_corpus(source_dir, output_dir, with_rows):
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(
            table if with_rows else table[:0], output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(data_dir, tmp_path_factory):
    return write_corpus(
        data_dir / "sf0.01", tmp_path_factory.mktemp("corpus"), with_rows=True
    )


@pytest.fixture(scope="module")
def texts(corpus):
    return list(
        to_multiset(
            query(corpus, "SELECT doc_id, coalesce(text, '') AS text FROM documents")
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_packs_documents_into_minimum_number_of_sequences(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts
    }
    sequences = defaultdict(list)
    for piece in jobs.pack_documents(spark, corpus).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequences[piece.sequence_id].append(piece)

    sequence_lengths = []
    for pieces in sequences.values():
        *offsets, sequence_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert offsets == [piece.offset for piece in pieces] and sequence_length <= 2048
        sequence_lengths.append(sequence_length)
    assert sum(sequence_lengths) == sum(map(len, token_ids.values()))
    assert len(sequences) == math.ceil(sum(sequence_lengths) / 2048)


def test_near_duplicate_links_match_brute_force(spark, corpus, texts):
    assert_same_rows(
        jobs.link_near_copies(spark, corpus), brute_force_jaccard_clusters(texts)
    )


def test_quality_metrics_are_exact_and_verdicts_agree_with_labels(spark, corpus, texts):
    verdicts_df = jobs.judge_quality(spark, corpus)
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        [(doc_id, *compute_base_metrics(text)) for doc_id, text in texts],
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled_df.select("quality", "kept"))
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.2 * confusion_matrix[0, False]


def test_repeated_passage_removal_matches_brute_force(spark, corpus, texts):
    reference_rows = brute_force_spans(texts, 200)
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining))
        for doc_id, size, spans, remaining in reference_rows
    ]
    assert_same_rows(jobs.cut_repeated_passages(spark, corpus), expected)


def test_predicts_language_of_held_out_documents(spark, corpus):
    predictions = (
        jobs.identify_languages(spark, corpus)
        .join(read_table(spark, corpus, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang
                for row in predictions
                if row.held_out and row.lang
            ]
        )
        > 0.98
    )


def test_secret_scan_matches_reference_patterns(spark, corpus, texts):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }

    def summarize_secrets(text):
        spans_by_kind = [
            [
                (*match.span(), kind)
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in patterns.items()
        ]
        sorted_spans = sorted(sum(spans_by_kind, []), key=lambda span: span[0])
        return *map(len, spans_by_kind), sha256(
            ",".join(
                f"{kind}:{start}:{end}" for start, end, kind in sorted_spans
            ).encode()
        )

    assert_same_rows(
        jobs.scan_secrets(spark, corpus).drop("spans"),
        [(doc_id, *summarize_secrets(text)) for doc_id, text in texts],
    )


def test_pseudonymization_replaces_all_pii_and_preserves_other_text(
    spark, corpus, texts
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}"
    )
    pseudonymized = {
        row.doc_id: row.text or ""
        for row in jobs.pseudonymize_documents(spark, corpus).collect()
    }
    assert sum(pseudonymized[doc_id] != text for doc_id, text in texts) > 20
    for doc_id, text in texts:
        assert not any(
            value in pseudonymized[doc_id] for value in pii_pattern.findall(text)
        )
        assert pii_pattern.sub("", pseudonymized[doc_id]) == pii_pattern.sub("", text)


def test_token_ids_match_tiktoken(spark, corpus, texts):
    token_ids = expected_ids(
        bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")),
        [text for _, text in texts],
    )
    expected = [
        (doc_id, len(id_bytes) // 4, sha256(id_bytes), sha256(text.encode()))
        for (doc_id, text), id_bytes in zip(texts, token_ids)
    ]
    assert_same_rows(jobs.encode_and_decode(spark, corpus), expected)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.nearest_embeddings, "nearest_embeddings"),
        (jobs.archive_pages, "archived_pages"),
    ],
)
def test_job_matches_reference_sql(spark, corpus, job, sql):
    assert_same_table(
        job(spark, corpus), query(corpus, jobs.read_specification_sql(sql))
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, corpus):
    # The email address is synthetic.
    passage = random_text(1, 60)
    email = "ann.lee@example.org"
    rows = with_edge_case_rows(
        [
            random_text(2, 200),
            edited(random_text(2, 200), 1, 0),
            "spam " * 50,
            f"{random_text(3, 80)}<{passage}",
            f"{passage}>{random_text(4, 80)}",
            f"{random_text(5, 40)} {email}",
        ]
    )
    docs_df = documents(
        spark, [(*row, None) for row in rows], "doc_id bigint, text string, lang string"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_dataframe(stage(spark, docs_df, corpus))
        assert docs_df.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMN_NAMES]
        stage_outputs.append(to_multiset(docs_df.select("doc_id", "text")))
    filtered, deduplicated, repeats_removed, pseudonymized = stage_outputs

    assert filtered == to_multiset(
        row for row in rows if not compute_base_metrics(row[1])[-1]
    )
    assert filtered - deduplicated == to_multiset(rows[:2])
    assert repeats_removed - deduplicated == to_multiset(
        [(3, f"{random_text(3, 80)}<"), (4, f">{random_text(4, 80)}")]
    )
    assert [
        (doc_id, email in text) for doc_id, text in pseudonymized - repeats_removed
    ] == [(5, False)]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)
    assert_same_rows(pieces_df.select("doc_id"), [row[:1] for row in pseudonymized])


def test_pseudonymizes_pii_adjacent_to_repeated_passage(spark, corpus):
    # The card number, IP address and phone number are synthetic.
    values = ["4111111111111111", "203.0.113.80", "+1 202-555-0143"]
    passages = [
        f" {random_text(1, 60)} ",
        f", {random_text(2, 60)}:",
        f"<{random_text(3, 60).replace(' ', '_')}>",
    ]
    adjacent_pii_texts = [
        f"{values[n - 1]}{passage}{values[n]}" for passage in passages for n in range(3)
    ]
    cleaned_df = corpus_pipeline.cut_repeats(
        spark, documents(spark, enumerate([*values, *adjacent_pii_texts])), corpus
    )
    pseudonymized_df = corpus_pipeline.pseudonymize(
        spark, checkpoint_dataframe(cleaned_df), corpus
    )
    texts = [
        text for _, text in sorted(pseudonymized_df.select("doc_id", "text").collect())
    ]

    assert not [text for text in texts if any(value in text for value in values)]
    pseudonyms = texts[:3]
    assert texts[3:] == [
        f"{pseudonyms[n - 1]} {pseudonyms[n]}" for _ in passages for n in range(3)
    ]


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(data_dir / "sf0.001", tmp_path, with_rows=False)
    ).isEmpty()
