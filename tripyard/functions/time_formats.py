"""Timestamp parsing for strings with no declared format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
_TIME_OF_DAY_PATTERN = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?)?"
_YEAR_FIRST_PATTERN = rf"^\s*((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME_OF_DAY_PATTERN})?){_UTC_OFFSET_PATTERN}\s*$"
_MONTH_FIRST_PATTERN = (
    r"^\s*([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
    r"(?: ([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?(?: ?([AaPp])[Mm])?)?\s*$"
)


def parse_timestamp(text_col: str) -> Column:
    """Parse ``text_col`` as ``timestamp_ntz``, detecting the format per value. Unparseable values become null.

    Accepts ISO dates with an optional time, such as ``2019-03-07T16:05:21.25Z``, and month-first dates, such as
    ``03/07/2019 04:05:23 PM``. UTC offsets are ignored, and dates without a time default to midnight.
    """
    month, day, year, hour, minute, second = (
        F.coalesce(
            F.regexp_extract(text_col, _MONTH_FIRST_PATTERN, group).try_cast("int"),
            F.lit(0),
        )
        for group in range(1, 7)
    )
    am_pm = F.upper(F.regexp_extract(text_col, _MONTH_FIRST_PATTERN, 7))
    hour_of_day = F.when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + (am_pm == "P").cast("int") * 12
    )
    month_first = F.try_make_timestamp_ntz(
        year, month, day, hour_of_day, minute, second
    )
    year_first = F.regexp_extract(text_col, _YEAR_FIRST_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    return F.when(F.col(text_col).contains("/"), month_first).otherwise(year_first)
