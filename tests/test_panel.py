from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelcast.functions.dates import MAX_MONTHS
from panelcast.operators import merge, panel, quality
from panelcast.operators.skew import salted_left_join
from panelcast.plans import panel as jobs
from panelcast.plans.cleaning_sql import clean_month, clean_sector
from panelcast.sources.tables import create_small_dataframe
from tests import by_hand
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    run_sql,
    session_settings,
)

NOVEMBER = date(2021, 11, 1)
JANUARY = date(2022, 1, 1)
MARCH = date(2022, 3, 1)
EARLY = datetime(2022, 2, 1)
LATE = datetime(2022, 5, 1)


@pytest.fixture
def reports(spark):
    rows = [
        ("2021-11", "A", "5", EARLY),
        ("2021/11", " a", "3", LATE),
        ("202111", "a", "4", LATE),
        ("2021-11", "a", "9", None),
        ("2022-01", "b", "7", EARLY),
        ("2022-01", "b", "pending", LATE),
        ("2022-03", None, "1", None),
        ("total", "c", "1", None),
    ]
    schema = "Date string, Sector_ID string, `Amount New House Trans` string, reported_at timestamp_ntz"
    return panel.clean_reports(create_small_dataframe(spark, rows, schema))


def filter_nonzero_amounts(df):
    return df.filter("amount != 0").select("month", "sector", "amount")


def test_panel_includes_partial_keys_and_excludes_unreported_months(reports):
    panel_df = panel.build_series_panel(reports).select("month", "sector", "year")
    assert_same_rows(
        panel_df, [(m, s, m.year) for m in (NOVEMBER, JANUARY, MARCH) for s in "abc"]
    )


def test_panel_keeps_latest_report_even_if_amount_is_invalid(reports):
    assert collect_rows(filter_nonzero_amounts(panel.build_series_panel(reports))) == [
        (NOVEMBER, "a", 4.0)
    ]


def test_densify_preserves_duplicates(reports):
    dense_df = panel.densify(reports)
    assert dense_df.count() == 9 + 3 + 1
    assert dense_df.agg(F.sum("amount")).first()[0] == 5 + 3 + 4 + 9 + 7


@pytest.mark.parametrize("kept", ["false", "month IS NULL", "sector IS NULL"])
def test_panel_is_empty_without_months_or_sectors(reports, kept):
    assert panel.build_series_panel(reports.filter(kept)).count() == 0
    assert panel.densify(reports.filter(kept)).count() == 0
    profile_df = quality.profile_merged_dataset(reports.filter(kept), {}, "amount")
    assert collect_rows(profile_df) == [(0, 4, "amount", 0, 0, 0, 0, 0, 0)]


def test_rejects_main_table_missing_required_columns(spark):
    with pytest.raises(ValueError, match="no sector or target column"):
        panel.clean_reports(
            create_small_dataframe(spark, [], "month string, zone string")
        )


def test_rejects_more_than_max_months(spark):
    months_df = spark.range(MAX_MONTHS + 1).select(
        F.expr("add_months(DATE'1700-01-01', id) AS month")
    )
    with pytest.raises(ValueError, match="distinct months"):
        panel.collect_distinct_months(months_df)


def test_case_insensitive_column_collisions_are_suffixed_until_unique(spark, reports):
    side_tables = {
        "a": create_small_dataframe(
            spark, [], "sector string, Price double, price_b double"
        ),
        "b": create_small_dataframe(spark, [], "month date, year int, price double"),
        "notes": create_small_dataframe(spark, [], "note string"),
        "towns": create_small_dataframe(spark, [], "city string, size int"),
    }
    merged = merge.merge_side_tables(panel.build_series_panel(reports), side_tables)
    assert merged.table.columns[4:] == ["Price", "price_b", "year_b", "price_b_b"]
    assert merged.skipped == {"notes": "no_key", "towns": "no_bridge"}
    with pytest.raises(ValueError, match="no_bridge"):
        merge.join_side_table(
            panel.build_series_panel(reports), side_tables["towns"], "towns"
        )


def test_city_from_yearly_table_is_used_as_join_key(spark, reports):
    side_tables = {
        "rates": create_small_dataframe(
            spark, [(2021, "Ulm")], "year int, city string"
        ),
        "towns": create_small_dataframe(
            spark, [("Ulm", 1), ("Orv", 2), (None, 3)], "city string, size int"
        ),
        "zones": create_small_dataframe(
            spark, [("a", "Orv")], "sector string, city string"
        ),
    }
    merged_df = merge.merge_side_tables(
        panel.build_series_panel(reports), side_tables
    ).table
    assert_same_rows(
        merged_df.select("year", "size").distinct(), [(2021, 1), (2022, None)]
    )


def test_duplicate_join_key_policies(spark, reports):
    panel_df = panel.build_series_panel(reports).filter("sector = 'a' AND year = 2021")
    rows = [(2021, 9.0, None), (2021, 1.0, 5.0), (2021, 2.0, 0.0)]
    side_df = create_small_dataframe(spark, rows, "year int, gdp double, spend double")
    assert merge.join_side_table(panel_df, side_df, "macro").count() == 3
    assert (
        collect_rows(
            merge.join_side_table(panel_df, side_df, "macro", "most_complete").select(
                side_df.columns
            )
        )
        == rows[2:]
    )
    with pytest.raises(ValueError, match="macro repeats a key"):
        merge.join_side_table(panel_df, side_df, "macro", "error")


def test_salted_left_join_matches_unsalted_join(spark):
    left_df = create_small_dataframe(
        spark,
        [(0, "x"), (0, "y"), (1, "z"), (5, "w"), (-1, "v"), (None, "u")],
        "k long, l string",
    )
    id_col = F.col("id")
    right_df = spark.range(9000).select(
        F.when(id_col % 4 < 2, id_col % 4).when(id_col % 4 == 2, id_col - 1).alias("k"),
        F.when(id_col % 4 != 1, id_col).alias("r"),
    )
    joined_df = salted_left_join(left_df, right_df, ["k"], shard_rows=200)
    assert "_shard" in get_query_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "k", "left"))


def test_join_coverage_counts_sector_in_two_cities_once(spark, reports):
    sector_cities = [("a", "Orv"), ("a", "Ulm"), ("elsewhere", "Esk")]
    side_tables = {
        "towns": create_small_dataframe(
            spark, [("Orv",), ("Ulm",), ("Esk",), (None,)], "city string"
        ),
        "zones": create_small_dataframe(
            spark, sector_cities, "sector string, city string"
        ),
    }
    assert_same_rows(
        quality.compute_join_coverage(reports, side_tables),
        [("towns", 4, 1, 1, 9, 3), ("zones", 3, 0, 1, 9, 3)],
    )


def test_exported_panel_is_sorted_across_part_files(spark, data_dir, tmp_path):
    (tmp_path / "part-old.csv").write_text("left from an earlier export")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_rows = collect_rows(jobs.sort_panel(spark, data_dir, str(tmp_path)))
    parts = [
        by_hand.parse_csv_document(path.read_text("utf-8"))
        for path in sorted(tmp_path.glob("part-*"))
    ]
    assert len(parts) > 1
    assert all(
        header == ["position", "month", "sector", "amount"] for header, _ in parts
    )
    csv_rows = [
        (int(p), date.fromisoformat(m), s, float(a))
        for _, part in parts
        for p, m, s, a in part
    ]
    assert csv_rows == sorted(exported_rows)


def test_panel_size_estimates_are_within_tolerance(spark, data_dir):
    key_exprs = {
        "new_house_transactions": (clean_month("month"), clean_sector("sector")),
        "land_transactions": (clean_month("month"), clean_sector("sector")),
        "resale_deals": ("date_trunc('month', date)", clean_sector("sector_id")),
    }
    estimates = {
        name: counts
        for name, *counts in collect_rows(jobs.approx_panel_size(spark, data_dir))
    }
    assert estimates.keys() == key_exprs.keys()
    for name, (month, sector) in key_exprs.items():
        exact_sql = f"""SELECT count(*), count(DISTINCT m), count(DISTINCT s), count(DISTINCT m || s)
                    FROM (SELECT {month} AS m, {sector} AS s FROM {name})"""
        [(n_rows, *distinct_counts)] = collect_rows(run_sql(exact_sql, data_dir))
        assert estimates[name][0] == n_rows
        assert estimates[name][1:4] == pytest.approx(distinct_counts, rel=0.03)
        assert estimates[name][4] == estimates[name][1] * estimates[name][2]
