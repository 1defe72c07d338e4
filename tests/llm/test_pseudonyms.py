"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII here is synthetic."""

import datetime
import ipaddress
import random
import re

import pytest
from pyspark.sql import functions as F

from landfall.llm.feistel import FeistelCipher
from landfall.llm.pseudonyms import pseudonymize, replace_personal_data, depseudonymize
from landfall.session import create_small_dataframe
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan

KEY = "made-up test key"


def replaced(spark, texts, key=KEY):
    df = create_small_dataframe(spark, enumerate(texts), "n int, text string")
    return [
        row.new
        for row in sorted(
            df.select(
                "n", replace_personal_data(F.col("text"), key).alias("new")
            ).collect()
        )
    ]


def luhn_checksum(number):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def is_iban(number):
    return (
        int(
            "".join(
                str(int(char, 36))
                for char in (number[4:] + number[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def shape(text):
    return "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    )


EXAMPLES = [
    (
        "email",
        "Zoë.Quill+7@mail.example.org",
        lambda value: value.endswith("@mail.example.org"),
    ),
    ("card", "4111 1111 1111 1111", lambda value: luhn_checksum(value) == 0),
    ("card", "378282246310005", lambda value: luhn_checksum(value) == 0),
    (
        "account",
        "1234567890123456",
        lambda value: luhn_checksum(value) == luhn_checksum("1234567890123456"),
    ),
    (
        "iban",
        "GB82 WEST 1234 5698 7654 32",
        lambda value: value.startswith("GB") and is_iban(value),
    ),
    ("iban", "DE89370400440532013000", is_iban),
    (
        "ssn",
        "219-09-9999",
        lambda value: re.fullmatch(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value
        ),
    ),
    ("phone", "+1 (017) 555-0113", lambda value: value.startswith("+1 (")),
    ("phone", "+44 20 7946 0958", lambda value: value.startswith("+44 ")),
    ("ip", "203.0.113.25", ipaddress.IPv4Address),
    ("date", "2024-02-29", datetime.date.fromisoformat),
    ("date", "31.12.1999", lambda value: datetime.datetime.strptime(value, "%d.%m.%Y")),
]


def test_each_pii_type_gets_valid_format_preserving_pseudonym(spark):
    results = replaced(spark, [f"See {value}." for _, value, _ in EXAMPLES])
    for (kind, value, is_valid), result in zip(EXAMPLES, results, strict=True):
        pseudonym = result.text.removeprefix("See ").removesuffix(".")
        assert result.kinds == [kind]
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        ), pseudonym


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    equivalent_pairs = [
        ("4111111111111111", "4111-1111-1111-1111"),
        ("+1 (212) 555-0199", "212.555.0199"),
        ("ann.lee@example.org", "ANN.LEE@EXAMPLE.ORG"),
    ]
    dates = {
        "1984-03-07": "%Y-%m-%d",
        "07.03.1984": "%d.%m.%Y",
        "03/07/1984": "%m/%d/%Y",
        "7 March 1984": "%d %B %Y",
    }
    texts = [row.text for row in replaced(spark, [*sum(equivalent_pairs, ()), *dates])]
    normalized = [re.sub(r"^\+1|\W", "", text).lower() for text in texts[:6]]
    assert normalized[::2] == normalized[1::2]
    assert len(set(map(datetime.datetime.strptime, texts[6:], dates.values()))) == 1
    assert replaced(spark, ["4111111111111111"], "another key")[0].text != texts[0]


@pytest.mark.parametrize(
    "layouts",
    [
        [
            "%Y/%m/%d",
            "%d.%m.%Y",
            "%-d.%-m.%Y",
            "%m/%d/%Y",
            "%-m/%-d/%Y",
            "%d/%m/%Y",
            "%-d/%-m/%Y",
        ],
        ["%d %B %Y", "%-d %B %Y", "%B %d, %Y", "%B %-d, %Y"],
    ],
    ids=["numbers", "month names"],
)
def test_date_pseudonyms_are_valid_format_preserving_and_reversible(spark, layouts):
    dates = [
        datetime.date(1900, 1, 1) + datetime.timedelta(offset)
        for offset in range(0, 73_049, 487)
    ]
    # Slash-separated dates are only recognized as day-first when the day is greater than 12.
    cases = [
        (date.strftime(fmt), fmt)
        for fmt in layouts
        for date in dates
        if date.day > 12 or "d/" not in fmt[:4]
    ]
    original_df = create_small_dataframe(
        spark,
        [(n, text) for n, (text, _) in enumerate(cases)],
        "doc_id bigint, text string",
    )
    pseudonymized_rows = sorted(pseudonymize(original_df, KEY).collect())
    for (original, fmt), (_, pseudonym) in zip(cases, pseudonymized_rows, strict=True):
        date = datetime.datetime.strptime(pseudonym, fmt.replace("-", ""))
        assert pseudonym != original and pseudonym in (
            date.strftime(fmt),
            date.strftime(fmt.replace("%d", "%-d")),
        )
    assert_same_rows(
        depseudonymize(
            create_small_dataframe(spark, pseudonymized_rows, original_df.schema), KEY
        ),
        original_df,
    )


def test_date_after_phone_number_is_matched_separately(spark):
    phone = "+44 20 7946 0958"
    dates = ["7 March 1984", "12/31/1999"]
    phone_pseudonym, *other_texts = (
        row.text
        for row in replaced(
            spark, [phone, *dates, *(f"{phone} {date}" for date in dates)]
        )
    )
    assert other_texts[2:] == [f"{phone_pseudonym} {date}" for date in other_texts[:2]]


def test_detects_pii_followed_by_time_or_phone_extension(spark):
    values = ["1984-03-07", "(212) 555-0199"]
    suffixes = ["T09:30:00Z", "x204."]
    texts = [
        row.text
        for row in replaced(spark, [*values, *map(str.__add__, values, suffixes)])
    ]
    assert texts[2:] == list(map(str.__add__, texts[:2], suffixes))
    assert [
        row.kinds for row in replaced(spark, ["1984-03-07Tb", "4111111111111111x2a"])
    ] == [[], []]


def test_detects_pii_in_scripts_without_spaces(spark):
    (result,) = replaced(
        spark, ["番号は4111111111111111です" + "、の" * 50 + "ann@example.orgまで"]
    )
    assert result.kinds == ["card", "email"] and result.text.endswith(
        "@example.orgまで"
    )


def test_values_failing_validation_are_unchanged(spark):
    non_pii_texts = [
        "2023-02-29",
        "13/13/2020",
        "1899-12-31",
        "256.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "DE00370400440532013000",
    ]
    non_pii_texts += [
        "version 2.0 of 1999",
        "3.14159265358979323",
        "ab4111111111111111",
        "9" * 50_000,
        "a" * 50_000 + "@",
        "x@y",
    ]
    assert [tuple(row) for row in replaced(spark, non_pii_texts)] == [
        (text, []) for text in non_pii_texts
    ]


def test_depseudonymize_restores_original_text(spark):
    rng = random.Random(0)
    values = [value for _, value, _ in EXAMPLES]
    values += [
        str(datetime.date(1900, 1, 1) + datetime.timedelta(offset))
        for offset in [0, 73_048, *range(1, 73_048, 499)]
    ]
    values += [str(ipaddress.IPv4Address(rng.getrandbits(32))) for _ in range(100)]
    values += [f"{area:03}-01-0001" for area in (1, 665, 667, 899)]
    mixed_texts = [
        " and ".join(rng.sample(values, 9)) + f" {random_text(n, 5)}" for n in range(20)
    ]
    original_df = documents(
        spark,
        with_edge_case_rows(
            [*values, *mixed_texts, f"{random_text(1, 100_000)} {values[0]}"]
        ),
    )
    pseudonymized_df = pseudonymize(original_df, KEY).cache()

    assert pseudonymized_df.columns == original_df.columns
    assert not any(
        value in row.text
        for row in pseudonymized_df.dropna(subset="text").collect()
        for value in values[:10]
    )
    assert_same_rows(depseudonymize(pseudonymized_df, KEY), original_df)


def test_feistel_cipher_permutes_mixed_radix_domain(spark):
    digits = F.expr("array(id div 35, id div 5 % 7, id % 5)")
    permuted = [
        tuple(row[0])
        for row in spark.range(105)
        .select(FeistelCipher(KEY)(digits, F.lit([3, 7, 5]), "t"))
        .collect()
    ]
    domain = [(n // 35, n // 5 % 7, n % 5) for n in range(105)]
    assert sorted(permuted) == domain
    assert sum(map(tuple.__eq__, permuted, domain)) < 8


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    plan = get_physical_plan(
        pseudonymize(spark.range(1).selectExpr("string(id) AS text"), KEY)
    )
    assert not re.search("Python|Arrow|Exchange", plan) and KEY not in plan


def test_rejects_empty_key():
    with pytest.raises(ValueError, match="need a key"):
        FeistelCipher("")
