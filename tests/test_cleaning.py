from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions import dates, headers, numbers, text
from panelcast.operators.keys import canonicalize_keys
from panelcast.sources.tables import create_small_dataframe
from tests import by_hand
from tests.support import collect_rows, session_settings

MARCH = date(2021, 3, 1)
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"


def apply(spark, transform, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"raw {data_type}"
    )
    # Shuffle to stop Catalyst from constant-folding the expression, so its generated code runs.
    return [
        value
        for (value,) in collect_rows(df.repartition(1).select(transform(F.col("raw"))))
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
        },
        {"spark.sql.session.timeZone": "Pacific/Auckland"},
    ],
)
def test_detect_month_accepts_only_supported_formats(spark, settings):
    valid = [
        "2021-03",
        "2021-3",
        "2021/03",
        "202103",
        "2021 Mar",
        "2021-MAR",
        "2021-03-17",
    ]
    valid += ["2021/3/7", "2021-03-31 23:59:59", f"\t2021-03{WIDE_SPACE}", " 202103\n"]
    invalid = [
        None,
        "",
        "2021",
        "2021-13",
        "202113",
        "20213",
        "2023-02-30",
        "22-05",
        "9999-12",
    ]
    invalid += [
        "2021-03/17",
        "2021-03-17 24:00:00",
        "2021-03-17T08:00:00",
        "2021 March",
        "2021 Mrz",
    ]
    with session_settings(spark, settings):
        assert apply(spark, dates.detect_month, valid + invalid) == [MARCH] * len(
            valid
        ) + [None] * len(invalid)


def test_accepts_only_years_in_supported_range(spark):
    years = [f"{year:04}" for year in range(10_000)]
    valid_years = list(range(dates.FIRST_YEAR, dates.LAST_YEAR + 1))
    assert [
        year for year in apply(spark, dates.normalize_year, years) if year
    ] == valid_years
    months = apply(spark, dates.detect_month, [f"{year}-01" for year in years])
    assert [month.year for month in months if month] == valid_years


@pytest.mark.parametrize(
    ("month_format", "good", "bad"),
    [
        (
            "%Y/%m",
            ["2021/03", "2021/3"],
            ["2021-03", "2021/3/7", "2021/13", " 2021/3", "2021/3\n"],
        ),
        ("%Y-%m-%d", ["2021-3-31"], ["2021-02-30", "2021-03"]),
        ("%Y%m%d", ["20210317"], ["2021317"]),
        ("%d.%m.%Y", ["7.3.2021"], ["7x3x2021"]),
        ("%B of %y", ["March of 21"], ["Mar of 21"]),
    ],
)
def test_parse_month_uses_only_the_specified_format(spark, month_format, good, bad):
    actual = apply(spark, lambda raw: dates.parse_month(raw, month_format), good + bad)
    assert actual == [MARCH] * len(good) + [None] * len(bad)


@pytest.mark.parametrize("month_format", ["%Y-%q", "yyyy-MM"])
def test_parse_month_rejects_invalid_format(spark, month_format):
    with pytest.raises(ValueError, match="month format"):
        dates.parse_month(F.col("raw"), month_format)


FRAGMENTS = [
    "2021",
    "1677",
    "03",
    "3",
    "13",
    "29",
    "0",
    "-",
    "/",
    " ",
    ".",
    "+",
    "e",
    "E",
    "Feb",
]
FRAGMENTS += [
    "08:30:00",
    HARD_SPACE,
    WIDE_SPACE,
    "\t",
    "\n",
    "NaN",
    "inf",
    "d",
    ",",
    "É",
    "Σ",
    "İ",
    "３",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join),
        min_size=300,
        max_size=400,
    )
)
def test_cleaning_functions_match_reference_on_arbitrary_text(spark, values):
    for transform, reference in [
        (dates.detect_month, by_hand.month),
        (dates.normalize_year, by_hand.year),
        (text.normalize_sector, by_hand.sector),
        (numbers.parse_number, by_hand.number),
    ]:
        assert dict(zip(values, apply(spark, transform, values))) == {
            v: reference(v) for v in values
        }


def test_invalid_targets_are_coerced_to_zero(spark):
    valid_cases = {"1.5": 1.5, f"{HARD_SPACE}-2e3 ": -2000.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,250.00",
        "-",
        "+-1",
        "1d",
        "0x10",
        "9万",
    ]
    actual = apply(spark, numbers.coerce_target, [*valid_cases, *invalid])
    assert actual == [*valid_cases.values(), *[0.0] * len(invalid)]


def test_integers_must_fit_64_bits(spark):
    values = [str(2**63 - 1), str(-(2**63)), str(2**63), " +007 ", "1.0"]
    assert apply(spark, numbers.parse_integer, values) == [
        2**63 - 1,
        -(2**63),
        None,
        7,
        None,
    ]


def test_normalize_sector_trims_all_whitespace_characters(spark):
    padded = [f"{space}Évrane  1{space}" for space in text.WHITE_SPACE]
    actual = apply(spark, text.normalize_sector, [*padded, text.WHITE_SPACE, None])
    assert actual == ["évrane  1"] * len(padded) + [None, None]


HEADER_CASES = [
    (["Date", "MONTH", "month", "x"], 2, None),
    (["Amount New House Trans", "AMOUNT_OF_NEW_HOUSE_TRANSACTION", "date"], 2, 1),
    (["x", "new house trans amount", "amount_new_house_trans"], None, 1),
    (["amount_new_house_transaction", "amount_new_house_transactions"], None, 1),
]


def test_column_lookup_is_consistent_between_schema_and_header_column(spark):
    header_rows = [header for header, _, _ in HEADER_CASES]
    month_aliases = headers.KEY_NAMES["month"]
    month_indices = apply(
        spark,
        lambda h: headers.find_column_index(h, month_aliases),
        header_rows,
        "array<string>",
    )
    target_indices = apply(spark, headers.target_position, header_rows, "array<string>")
    assert list(zip(header_rows, month_indices, target_indices)) == HEADER_CASES
    for header, month_index, target_index in HEADER_CASES:
        assert headers.find_column(header, month_aliases) == (
            None if month_index is None else header[month_index]
        )
        assert headers.find_target(header) == (
            None if target_index is None else header[target_index]
        )


def test_canonicalize_keys_normalizes_names_and_types(spark):
    row = (float("nan"), datetime(2021, 3, 17, 8), 2021.0, 7, " Ulm ", "")
    df = create_small_dataframe(
        spark, [row], "a double, b timestamp_ntz, c double, d int, e string, f string"
    )
    raw_df = df.toDF(
        "price.per`m2 ", " Date", "STAT_YEAR", "Sector_ID", "city_name", "note"
    )
    canonical_df = canonicalize_keys(raw_df)
    assert canonical_df.columns == [
        "price.per`m2",
        "month",
        "year",
        "sector",
        "city",
        "note",
    ]
    assert collect_rows(canonical_df) == [(None, MARCH, 2021, "7", " Ulm ", None)]
