"""Date pseudonymization. The day number is permuted, so a date maps consistently across formats."""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import let
from landfall.llm.feistel import FeistelCipher

MONTHS = "January February March April May June July August September October November December".split()
MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"

# The years 1900 to 2099 have 73,049 days, which factors as 17 * 4,297.
MIN_DATE = datetime.date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
_YEAR_PATTERN = r"(?:19|20)\d\d"
_UNPADDED_NUMBER_PATTERN = r"[1-9]\d?"
_DAY_ABOVE_12_PATTERN = r"(?:1[3-9]|[23]\d)"
# Every format can represent over a quarter of all dates, so the probability of needing more steps is below 1e-16.
_MAX_CYCLE_WALK_STEPS = 128


class _DateFormat(NamedTuple):
    """``order`` is the order of the year, month and day fields. ``template`` takes those fields and the month name."""

    pattern: str
    order: str
    template: str


# The first matching format takes precedence, so ambiguous slash-separated dates are parsed month first.
_DATE_FORMATS = (
    _DateFormat(rf"{_YEAR_PATTERN}-\d\d-\d\d", "ymd", "%1$d-%2$02d-%3$02d"),
    _DateFormat(rf"{_YEAR_PATTERN}/\d\d/\d\d", "ymd", "%1$d/%2$02d/%3$02d"),
    _DateFormat(rf"\d\d\.\d\d\.{_YEAR_PATTERN}", "dmy", "%3$02d.%2$02d.%1$d"),
    _DateFormat(
        rf"{_UNPADDED_NUMBER_PATTERN}\.{_UNPADDED_NUMBER_PATTERN}\.{_YEAR_PATTERN}",
        "dmy",
        "%3$d.%2$d.%1$d",
    ),
    _DateFormat(
        rf"{_DAY_ABOVE_12_PATTERN}/\d\d/{_YEAR_PATTERN}", "dmy", "%3$02d/%2$02d/%1$d"
    ),
    _DateFormat(
        rf"{_DAY_ABOVE_12_PATTERN}/\d/{_YEAR_PATTERN}", "dmy", "%3$d/%2$d/%1$d"
    ),
    _DateFormat(rf"\d\d/\d\d/{_YEAR_PATTERN}", "mdy", "%2$02d/%3$02d/%1$d"),
    _DateFormat(
        rf"{_UNPADDED_NUMBER_PATTERN}/{_UNPADDED_NUMBER_PATTERN}/{_YEAR_PATTERN}",
        "mdy",
        "%2$d/%3$d/%1$d",
    ),
    _DateFormat(rf"0\d {MONTH_PATTERN} {_YEAR_PATTERN}", "dmy", "%3$02d %4$s %1$d"),
    _DateFormat(
        rf"{_UNPADDED_NUMBER_PATTERN} {MONTH_PATTERN} {_YEAR_PATTERN}",
        "dmy",
        "%3$d %4$s %1$d",
    ),
    _DateFormat(rf"{MONTH_PATTERN} 0\d, {_YEAR_PATTERN}", "mdy", "%4$s %3$02d, %1$d"),
    _DateFormat(
        rf"{MONTH_PATTERN} {_UNPADDED_NUMBER_PATTERN}, {_YEAR_PATTERN}",
        "mdy",
        "%4$s %3$d, %1$d",
    ),
)
DATE_PATTERN = "|".join(fmt.pattern for fmt in _DATE_FORMATS)


def date_pseudonym(date: Column, cipher: FeistelCipher) -> Column:
    """Return a format-preserving pseudonym for a ``DATE_PATTERN`` match, or null if it is not a valid date.

    Some formats can represent only some dates: 31/12/1999 must not become 01/02/2003, which would be parsed month
    first. In that case the permutation is reapplied until the date fits the format (cycle walking). The mapping
    remains one-to-one and reversible, but the same date may get different pseudonyms in different formats.
    """

    def cycle_walk(format_index: Column) -> Column:
        def build_state(day: Column) -> Column:
            valid_text = let(
                _format_day_number(day, format_index),
                lambda text: F.when(_detect_date_format(text) == format_index, text),
            )
            return _state(day, valid_text)

        def step(state: Column, _: Column) -> Column:
            is_done = state.day.isNull() | state.text.isNotNull()
            return F.when(is_done, state).otherwise(
                let(_permute_day_number(state.day, cipher), build_state)
            )

        initial_state = _state(
            _parse_day_number(date, format_index), F.lit(None).cast("string")
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_CYCLE_WALK_STEPS), initial_state, step
        ).text

    return let(_detect_date_format(date), cycle_walk)


def _state(day: Column, text: Column) -> Column:
    return F.struct(day.alias("day"), text.alias("text"))


def _detect_date_format(date: Column) -> Column:
    return F.coalesce(
        *(
            F.when(date.rlike(f"^{fmt.pattern}$"), index)
            for index, fmt in enumerate(_DATE_FORMATS)
        )
    )


def _parse_day_number(date: Column, format_index: Column) -> Column:
    order = F.lit([fmt.order for fmt in _DATE_FORMATS])[format_index]
    year, month, day = (
        F.element_at(F.split(date, r"\W+"), F.instr(order, part)) for part in "ymd"
    )
    month_number = F.coalesce(
        month.try_cast("int"), F.array_position(F.lit(MONTHS), month)
    )
    return F.datediff(
        F.concat_ws("-", year, month_number, day).try_cast("date"), F.lit(MIN_DATE)
    )


def _permute_day_number(day: Column, cipher: FeistelCipher) -> Column:
    digits = F.array(F.floor(day / _DAY_RADICES[1]), day % _DAY_RADICES[1])
    return let(
        cipher(digits, F.lit(_DAY_RADICES), "date"),
        lambda permuted: permuted[0] * _DAY_RADICES[1] + permuted[1],
    )


def _format_day_number(day: Column, format_index: Column) -> Column:
    date = F.date_add(F.lit(MIN_DATE), day)
    template = F.lit([fmt.template for fmt in _DATE_FORMATS])[format_index]
    return F.printf(
        template,
        F.year(date),
        F.month(date),
        F.day(date),
        F.element_at(F.lit(MONTHS), F.month(date)),
    )
