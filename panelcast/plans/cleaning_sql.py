"""DuckDB SQL equivalents of the cleaning rules and the jobs in :mod:`panelcast.plans.cleaning`."""

_WHITESPACE_PATTERN = r"[\x09-\x0D\x85\pZ]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DAY_PATTERN = "[0-9]{1,2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Supported month formats as (label, regex for the part after the year, strptime format).
MONTH_PATTERNS = (
    ("Y-M", f"-{_DAY_PATTERN}", "%Y-%m"),
    ("Y/M", f"/{_DAY_PATTERN}", "%Y/%m"),
    ("YYYYMM", "[0-9]{2}", "%Y%m"),
    ("Y Mon", " [A-Za-z]{3}", "%Y %b"),
    ("Y-Mon", "-[A-Za-z]{3}", "%Y-%b"),
    ("Y-M-D", f"-{_DAY_PATTERN}-{_DAY_PATTERN}", "%Y-%m-%d"),
    ("Y/M/D", f"/{_DAY_PATTERN}/{_DAY_PATTERN}", "%Y/%m/%d"),
    (
        "Y-M-D h:m:s",
        f"-{_DAY_PATTERN}-{_DAY_PATTERN} {_TIME_PATTERN}",
        "%Y-%m-%d %H:%M:%S",
    ),
)


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_sector(expr: str) -> str:
    return f"nullif(lower({strip_whitespace(expr)}), '')"


def clean_month(expr: str) -> str:
    stripped = strip_whitespace(expr)
    when_clauses = " ".join(
        f"WHEN regexp_full_match({stripped}, '[0-9]{{4}}{suffix_pattern}') THEN try_strptime({stripped}, '{fmt}')"
        for _, suffix_pattern, fmt in MONTH_PATTERNS
    )
    return f"""CASE WHEN TRY_CAST({stripped}[:4] AS INTEGER) BETWEEN 1678 AND 2261
        THEN CAST(date_trunc('month', CASE {when_clauses} END) AS DATE) END"""


def parse_month_with_format(expr: str, format_label: str) -> str:
    [(suffix_pattern, fmt)] = [
        entry[1:] for entry in MONTH_PATTERNS if entry[0] == format_label
    ]
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}{suffix_pattern}')
        AND TRY_CAST({expr}[:4] AS INTEGER) BETWEEN 1678 AND 2261
        THEN CAST(date_trunc('month', try_strptime({expr}, '{fmt}')) AS DATE) END"""


def clean_year(expr: str) -> str:
    year = f"TRY_CAST(regexp_extract({strip_whitespace(expr)}, '^([0-9]{{4}})([^0-9]|$)', 1) AS INTEGER)"
    return f"CASE WHEN {year} BETWEEN 1678 AND 2261 THEN {year} END"


def number(expr: str) -> str:
    stripped = strip_whitespace(expr)
    return f"""CASE WHEN regexp_full_match({stripped}, '{_NUMBER_PATTERN}')
        THEN {finite_or_null(f"TRY_CAST({stripped} AS DOUBLE)")} END"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


DETECTED_MONTHS = f"""
SELECT month AS raw_month, {clean_month("month")} AS month FROM new_house_transactions"""

SLASHED_MONTHS = f"""
SELECT month AS raw_month, {parse_month_with_format("month", "Y/M")} AS month FROM land_transactions"""

NORMALIZED_SECTORS = f"""
SELECT sector AS raw_sector, {clean_sector("sector")} AS sector FROM new_house_transactions"""

NORMALIZED_YEARS = f"""
SELECT stat_year AS raw_year, {clean_year("stat_year")} AS year FROM sector_plans"""

COERCED_TARGETS = f"""
SELECT raw_amount, coalesce(value, 0) AS amount, value IS NOT NULL AS is_number
FROM (SELECT amount_new_house_transactions AS raw_amount,
             {number("amount_new_house_transactions")} AS value
      FROM new_house_transactions)"""
