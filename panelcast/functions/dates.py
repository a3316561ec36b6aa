"""Parse months, years and timestamps from strings.

Each value is parsed independently and invalid input returns null instead of raising, so results
do not depend on other rows or on the session's ANSI mode or time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from panelcast.functions.text import PADDING, strip

# Years outside this range are sentinel values such as 9999. The range also bounds the length of
# a monthly series, so all of its months safely fit in one list or one task.
FIRST_YEAR, LAST_YEAR = 1678, 2261
_YEAR_IN_RANGE = (
    "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|16[89][0-9]|167[89]|22[0-5][0-9]|226[01])"
)
MAX_MONTHS = 12 * (LAST_YEAR - FIRST_YEAR + 1)

# Common month formats by label, in priority order.
MONTH_FORMATS = {
    "Y-M": "%Y-%m",
    "Y/M": "%Y/%m",
    "YYYYMM": "%Y%m",
    "Y Mon": "%Y %b",
    "Y-M-D": "%Y-%m-%d",
    "Y/M/D": "%Y/%m/%d",
}

# Maps each strftime directive to its regex and Spark datetime pattern.
_DIRECTIVES = {
    "%Y": (_YEAR_IN_RANGE, "yyyy"),
    "%y": ("[0-9]{2}", "yy"),
    "%m": ("[0-9]{1,2}", "M"),
    "%b": ("[A-Za-z]{3}", "MMM"),
    "%B": ("[A-Za-z]{3,9}", "MMMM"),
    "%d": ("[0-9]{1,2}", "d"),
    "%H": ("(?:[01][0-9]|2[0-3])", "HH"),
    "%M": ("[0-5][0-9]", "mm"),
    "%S": ("[0-5][0-9]", "ss"),
}
# Formats without separators, such as 202103, require a two-digit month and day.
_FIXED_WIDTH_DIRECTIVES = _DIRECTIVES | {
    "%m": ("[0-9]{2}", "MM"),
    "%d": ("[0-9]{2}", "dd"),
}

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def _translate_format(month_format: str) -> tuple[str, str]:
    """Convert a strftime format to a regex and a Spark datetime pattern."""
    directives = (
        _FIXED_WIDTH_DIRECTIVES
        if re.search("%[Yymd]%[Yymd]", month_format)
        else _DIRECTIVES
    )
    regex = spark_pattern = ""
    for token in re.findall("%.?|[^%]+", month_format):
        if token in directives:
            regex += directives[token][0]
            spark_pattern += directives[token][1]
        elif token.startswith("%"):
            raise ValueError(
                f"unsupported directive {token!r} in month format {month_format!r}"
            )
        else:
            regex += re.escape(token)
            spark_pattern += "'" + token.replace("'", "''") + "'"
    if not re.search("%[Yy]", month_format):
        raise ValueError(
            f"month format {month_format!r} has no year; write it like '%Y-%m'"
        )
    return regex, spark_pattern


def matches_month_format(
    text: Column, *month_formats: str, padded: bool = False
) -> Column:
    """Check whether the entire string matches any of the formats, without validating the date."""
    regex = "|".join(
        _translate_format(month_format)[0] for month_format in month_formats
    )
    padding = PADDING if padded else ""
    return text.rlike(rf"\A{padding}(?:{regex}){padding}\z")


def detect_month(raw: Column) -> Column:
    """Parse a string in any common format to the first day of its month, or null if invalid."""
    raw = raw.cast("string")
    text = strip(raw)
    slash = F.lit("/")
    dash = F.lit("-")
    numeric_formats = ("%Y-%m", "%Y/%m", "%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S")
    return (
        # Fast path: most values need no trimming or truncation.
        F.when(
            matches_month_format(raw, "%Y-%m", "%Y/%m"),
            F.replace(raw, slash, dash).try_cast("date"),
        )
        .when(
            matches_month_format(raw, *numeric_formats, padded=True),
            F.trunc(F.replace(text, slash, dash).try_cast("date"), "month"),
        )
        .when(
            matches_month_format(raw, "%Y%m", padded=True),
            F.overlay(text, dash, 5, 0).try_cast("date"),
        )
        .when(
            matches_month_format(raw, "%Y %b", "%Y-%b", padded=True),
            F.try_to_date(F.overlay(text, dash, 5, 1), "yyyy-MMM"),
        )
    )


def parse_month(raw: Column, month_format: str) -> Column:
    """Parse a string in an exact strftime format to the first day of its month, or null."""
    text = raw.cast("string")
    _, spark_pattern = _translate_format(month_format)
    return F.when(
        matches_month_format(text, month_format),
        F.trunc(F.try_to_date(text, spark_pattern), "month"),
    )


def truncate_to_month(time_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(time_col.cast("date"), "month")


def normalize_month(
    raw: Column, data_type: DataType, month_format: str | None = None
) -> Column:
    """Convert a column to a month key by truncating temporal types and parsing all others."""
    if isinstance(data_type, _TEMPORAL_TYPES):
        return truncate_to_month(raw)
    return parse_month(raw, month_format) if month_format else detect_month(raw)


def normalize_year(raw: Column) -> Column:
    """Extract the leading year from a value such as 2021, 2021.0 or 2021-12-31, or return null."""
    year_regex = rf"\A{PADDING}({_YEAR_IN_RANGE})(?![0-9])"
    return F.get(
        F.regexp_extract_all(raw.cast("string"), F.lit(year_regex), 1), 0
    ).cast("int")


def to_sortable_time(raw: Column, data_type: DataType) -> Column:
    """Convert a time column to a chronological sort key, so 2024-9 sorts before 2024-10.

    Strings are parsed as an ISO date, an ISO timestamp or a month, and become null if invalid.
    Other types already sort correctly and are returned unchanged.
    """
    if not isinstance(data_type, StringType):
        return raw
    text = F.replace(strip(raw), F.lit("/"), F.lit("-"))
    has_day = text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]")
    month = detect_month(raw).cast("timestamp_ntz")
    return F.when(has_day, text.try_cast("timestamp_ntz")).otherwise(month)
