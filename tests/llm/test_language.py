"""Tests that language Bloom filters classify held-out texts accurately, even when nearly saturated."""

from pyspark.sql import functions as F

from landfall.llm import language
from landfall.llm.language import BloomFilterConfig
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages, more than fit in a one-byte bitmask. Adjacent alphabets share most of their letters.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüжд漢"[2 * n : 2 * n + 7] for n in range(12)
}


def generate_documents(languages, first_seed, docs_per_language, n_words):
    labels = [lang for lang in languages for _ in range(docs_per_language)]
    return [
        (seed, random_text(seed, n_words, ALPHABETS[lang]), lang)
        for seed, lang in enumerate(labels, first_seed)
    ]


def test_classifies_held_out_texts_despite_label_noise(spark):
    training_rows = generate_documents(ALPHABETS, 0, 20, 200)
    mislabelled_rows = [(doc_id, text, "l0") for doc_id, text, _ in training_rows[::20]]
    filters = language.train(
        documents(
            spark,
            [*training_rows, *mislabelled_rows, (0, "abc", None), (0, None, "x")],
            SCHEMA,
        )
    )
    held_out_rows = [
        (doc_id, text.upper(), lang)
        for doc_id, text, lang in generate_documents(ALPHABETS, 1000, 10, 25)
    ]

    assert sorted(filters.languages) == sorted(ALPHABETS)
    predictions_df = language.predict(documents(spark, held_out_rows, SCHEMA), filters)
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in held_out_rows],
    )


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    training_rows = [
        *generate_documents(["l0"], 0, 20, 200),
        (99, "mn nm mm nn", "sparse"),
    ]
    filters = language.train(
        documents(spark, training_rows, SCHEMA),
        BloomFilterConfig(gram_lengths=(4,), slot_bits=12),
    )
    assert filters.false_positive_rates[0] > 0.5

    rows = [
        (1, random_text(1, 3000, "stuvwxyz")),
        (2, "mn nm mm nn " * 40 + random_text(2, 100, "stuvwxyz")),
    ]
    unseen_lang_row, mixed_lang_row = sorted(
        language.predict(documents(spark, rows), filters).collect()
    )
    assert unseen_lang_row.score < 0.1
    assert mixed_lang_row.lang_pred == "sparse"


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    filters = language.train(
        documents(spark, generate_documents(["l0", "l5"], 0, 5, 200), SCHEMA)
    )
    mixed_lang_text = random_text(1, 100_000, ALPHABETS["l0"]) + random_text(
        2, 130_000, ALPHABETS["l5"]
    )
    rows = with_edge_case_rows(["12 + 34 = ?!", "😀", mixed_lang_text])
    predictions_df = language.predict(documents(spark, rows), filters).cache()

    assert predictions_df.filter("doc_id = 2").first().lang_pred == "l5"
    assert predictions_df.filter(
        "score NOT BETWEEN 0 AND 1 OR lang_pred = 'und' AND score > 0"
    ).isEmpty()
    assert_same_rows(
        predictions_df.select("doc_id", F.col("lang_pred") == "und"),
        [(doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows],
    )


def test_predicts_undetermined_without_training_data(spark):
    filters = language.train(documents(spark, [], SCHEMA))
    assert_same_rows(
        language.predict(documents(spark, [(1, "word")]), filters), [(1, "und", 0.0)]
    )
    assert language.predict(documents(spark, []), filters).isEmpty()
