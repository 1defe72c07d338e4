"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, parsed as a mixed-radix number, permuted by a keyed Feistel network, and rendered
in its original format. Card numbers still pass their checksum and dates stay valid. Equal values get the same
pseudonym in every document, distinct values never collide, and the mapping is reversible with the key. Only
row-level built-in functions are used, with no lookup table or shuffle.

The query plan contains a digest of the key, so treat Spark event logs as being as sensitive as the key.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import let
from landfall.llm.date_pseudonyms import DATE_PATTERN, MONTH_PATTERN, date_pseudonym
from landfall.llm.feistel import FeistelCipher
from landfall.llm.frames import with_text

# Characters in emails and account numbers are substituted within their own alphabet. Unlisted ones are unchanged.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
COUNTRY_CODE_PATTERN = (
    r"^\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)

# A phone number may continue after a space, unless a date starts there.
_NEXT_DIGIT_PATTERN = rf"(?:(?:-| (?!\d{{1,4}}/\d\d?/\d|\d\d? {MONTH_PATTERN} \d))?\d)"
# A match must not end inside a word or number, but may be followed directly by a time or phone extension.
_END_BOUNDARY_PATTERN = r"(?:(?![\p{LC}\d]|\.\d)|(?=T\d\d:\d\d|x\d{1,6}(?![\p{LC}\d])))"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format. ``rewrite`` returns the pseudonym for a ``pattern`` match, or null if it fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text``, preserving all rows and columns. Null and PII-free texts are unchanged."""
    return with_text(
        documents, documents.columns, replace_personal_data(F.col("text"), key).text
    )


def depseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Undo :func:`pseudonymize`."""
    return with_text(
        documents,
        documents.columns,
        replace_personal_data(F.col("text"), key, inverse=True).text,
    )


def replace_personal_data(text: Column, key: str, inverse: bool = False) -> Column:
    """Return a struct with the rewritten ``text`` and the ``kinds`` of the replaced values.

    The kinds are ``email`` (domain preserved), ``iban``, ``card`` (13 to 19 digits with a valid Luhn checksum),
    ``account`` (the same with an invalid one), ``ssn``, ``phone`` (country code preserved), ``ip`` and ``date``
    (1900 to 2099, as in 2024-12-31, 2024/12/31, 31.12.2024, 12/31/2024, 31/12/2024, 1/2/2024, 31 December 2024 or
    December 31, 2024). Invalid dates and numbers are unchanged. Only dates can change in length.
    """
    formats = _build_pii_formats()
    cipher = FeistelCipher(key, inverse)
    email_pattern = formats[0].pattern
    numeric_pattern = "|".join(dict.fromkeys(fmt.pattern for fmt in formats[1:]))
    # Boundary checks ignore uncased letters, because scripts without case often have no spaces between words.
    pattern = rf"(?<![\p{{LC}}\d])(?:{email_pattern}|(?=[\d+(A-Z])(?<!\d\.)(?:{numeric_pattern}){_END_BOUNDARY_PATTERN})"

    def replace_match(match: Column) -> Column:
        def try_format(fmt: _PiiFormat) -> Column:
            pseudonym = F.when(
                match.rlike(f"^(?:{fmt.pattern})$"), fmt.rewrite(match, cipher)
            )
            return let(
                pseudonym,
                lambda value: F.when(
                    value.isNotNull(), _replacement_struct(value, F.lit(fmt.kind))
                ),
            )

        return F.coalesce(
            *map(try_format, formats),
            _replacement_struct(match, F.lit(None).cast("string")),
        )

    def apply_replacements(replacements: Column) -> Column:
        parts = F.zip_with(
            F.split(text, pattern),
            replacements.text,
            lambda prefix, value: F.concat_ws("", prefix, value),
        )
        rewritten = F.when(F.size(replacements) > 0, F.concat_ws("", parts)).otherwise(
            text
        )
        return F.struct(
            rewritten.alias("text"), F.array_compact(replacements.kind).alias("kinds")
        )

    text = text.cast("string")
    # Every format contains a digit or "@", so prefilter on those before running the much more expensive full regex.
    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    return let(F.transform(matches, replace_match), apply_replacements)


def _build_pii_formats() -> list[_PiiFormat]:
    long_number = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    nanp_phone = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    phone = (
        nanp_phone
        + rf"|\+\d{{1,3}} ?\(\d{{1,4}}\){_NEXT_DIGIT_PATTERN}{{6,10}}|\+\d{_NEXT_DIGIT_PATTERN}{{7,14}}"
    )
    return [
        _PiiFormat(
            "email",
            r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}\.){1,8}\p{LC}{2,24}",
            _pseudonymize_email,
        ),
        _PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
            _pseudonymize_iban,
        ),
        _PiiFormat(
            "card",
            long_number,
            lambda number, cipher: F.when(
                _luhn_remainder(number) == 0, _pseudonymize_long_number(number, cipher)
            ),
        ),
        _PiiFormat("account", long_number, _pseudonymize_long_number),
        _PiiFormat(
            "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn
        ),
        _PiiFormat("phone", phone, _pseudonymize_phone),
        _PiiFormat(
            "ip", rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _pseudonymize_ip
        ),
        _PiiFormat("date", DATE_PATTERN, date_pseudonym),
    ]


def _replacement_struct(text: Column, kind: Column) -> Column:
    return F.struct(text.alias("text"), kind.alias("kind"))


def _permute_characters(
    value: Column, cipher: FeistelCipher, tweak: Column | str
) -> Column:
    """Apply the cipher to a value's letters and digits. Separators and case are preserved and don't affect it."""
    charset = F.lit("".join(ALPHABETS))
    offsets = [
        sum(map(len, ALPHABETS[:index]))
        for index, alphabet in enumerate(ALPHABETS)
        for _ in alphabet
    ]
    radices = [len(alphabet) for alphabet in ALPHABETS for _ in alphabet]
    offset_by_code, radix_by_code = (
        F.expr(f"array{tuple(table)}") for table in (offsets, radices)
    )

    def permute(chars: Column, codes: Column) -> Column:
        valid_codes = F.array_remove(codes, -1)
        digits = F.transform(valid_codes, lambda code: code - offset_by_code[code])
        permuted = cipher(
            digits, F.transform(valid_codes, lambda code: radix_by_code[code]), tweak
        )
        return let(
            permuted,
            lambda new_digits: F.transform(
                chars, lambda char, index: replace_char(char, index, codes, new_digits)
            ),
        )

    def replace_char(
        char: Column, index: Column, codes: Column, digits: Column
    ) -> Column:
        digit = digits[F.size(F.array_remove(F.slice(codes, 1, index), -1))]
        new_char = F.substr(charset, offset_by_code[codes[index]] + digit + 1, F.lit(1))
        return (
            F.when(codes[index] < 0, char)
            .when(char == F.lower(char), new_char)
            .otherwise(F.upper(new_char))
        )

    def encode_and_permute(chars: Column) -> Column:
        codes = F.transform(chars, lambda char: F.position(F.lower(char), charset) - 1)
        return let(codes, lambda codes: permute(chars, codes))

    return F.concat_ws("", let(F.split(value, ""), encode_and_permute))


def _pseudonymize_email(address: Column, cipher: FeistelCipher) -> Column:
    local_part = F.substring_index(address, "@", 1)
    domain = F.substring_index(address, "@", -1)
    return F.concat_ws(
        "@", _permute_characters(local_part, cipher, F.lower(domain)), domain
    )


def _pseudonymize_phone(number: Column, cipher: FeistelCipher) -> Column:
    national_number = F.regexp_replace(number, COUNTRY_CODE_PATTERN, "")
    return F.concat(
        F.regexp_extract(number, COUNTRY_CODE_PATTERN, 0),
        _permute_characters(national_number, cipher, "phone"),
    )


def _pseudonymize_long_number(number: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card or account number.

    The check digit preserves the Luhn remainder, so valid card numbers stay valid and invalid ones stay invalid.
    """
    body = _permute_characters(F.left(number, F.length(number) - 1), cipher, "number")
    return let(
        body,
        lambda body: F.concat(
            body,
            F.pmod(
                _luhn_remainder(number) - _luhn_remainder(F.concat(body, F.lit("0"))),
                F.lit(10),
            ),
        ),
    )


def _luhn_remainder(number: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0)).cast("array<int>")
    doubled = F.expr("array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)")
    weighted = F.transform(
        digits,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit) % 10


def _pseudonymize_iban(number: Column, cipher: FeistelCipher) -> Column:
    def with_check_digits(account: Column) -> Column:
        def update_mod97(remainder: Column, char: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int")
                % 97
            )

        country = F.substring(number, 1, 2)
        chars = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        return F.format_string(
            "%s%02d%s",
            country,
            98 - F.aggregate(chars, F.lit(0), update_mod97),
            account,
        )

    account = F.substr(number, F.lit(5))
    pseudonym = let(
        _permute_characters(account, cipher, F.substring(number, 1, 2)),
        with_check_digits,
    )
    return F.when(with_check_digits(account) == number, pseudonym)


def _pseudonymize_ssn(number: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1 to 899 excluding 666, and nonzero group and serial."""
    parts = F.split(number, "-").cast("array<int>")
    digits = F.array(
        parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
    )
    return let(
        cipher(digits, F.lit([898, 99, 9999]), "ssn"),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )


def _pseudonymize_ip(address: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count (0 to 9, 10 to 99 or 100 to 255)."""
    octets = F.split(address, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    permuted = cipher(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low),
        radices,
        "ip",
    )
    return F.concat_ws(
        ".",
        F.zip_with(
            permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
        ),
    )
