"""Test jobs against hand-computed results on a small synthetic market dataset."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.plans import deliveries, features, forecasting, panel, scoring
from panelcast.scoring.batches import AMOUNT
from panelcast.sources.tables import MAIN_TABLE
from tests.support import assert_same_rows

NOV = date(2023, 11, 1)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
EARLY = datetime(2024, 3, 1)
LATE = datetime(2024, 4, 1)

TABLES = {
    MAIN_TABLE: [
        ("month", "sector", AMOUNT, "reported_at"),
        ("2023-11", "a", "10", EARLY),
        ("2023/11", "b", "10", EARLY),
        ("202312", " A", "10", EARLY),
        ("2023 Dec", "b", "10", EARLY),
        ("2024-01", "a", "99", EARLY),
        ("2024-1", "A ", "14", LATE),
        ("2024-02", "a", "6", EARLY),
        ("total", "b", "1", EARLY),
        ("2024-02", None, "1", EARLY),
    ],
    "land_transactions": [
        ("month", "sector", "land_area", "price"),
        ("2023/11", "a", 2.0, 100.0),
        ("2023-11", "A", 9.0, None),
        ("2024/01", "a", 4.0, None),
        ("soon", "a", 1.0, 1.0),
        ("soon", "a", 1.0, 1.0),
    ],
    "search_index": [
        ("date", "search_volume", "price"),
        ("2023-11-15", 30, 1.0),
        ("2023-12-15", 50, 2.0),
    ],
    "sector_plans": [
        ("stat_year", "sector_id", "city_name", "planned_units"),
        ("2024.0", "b", "Orv", 7),
    ],
    "city_indexes": [("city_indicator_data_year", "gdp"), (2023, 5.0)],
    "sector_poi": [("sector", "city", "shops"), ("a", "Ulm", 3)],
    "city_profiles": [
        ("city_name", "tier"),
        ("Ulm", 1),
        ("ulm", 4),
        ("Orv", 2),
        ("Orv", 3),
    ],
    "orders": [
        ("o_orderdate", "o_custkey", "o_totalprice"),
        (datetime(2023, 11, 2), 7, 1.0),
        (datetime(2023, 11, 30), 7, 2.0),
        (datetime(2023, 12, 1), 7, math.inf),
        (datetime(2024, 2, 9), 7, 6.0),
        (datetime(2024, 3, 1), 8, 5.0),
        (datetime(2024, 1, 1), None, 5.0),
    ],
    "scoring_rows": [
        ("row_id", "batch_id", "year_month", "sector", AMOUNT),
        *((n, 1, f"2021-{13 - n}", "a", None) for n in range(1, 13)),
        (13, 1, "2020-12", "a", 0.0),
        (14, 1, "2021-12", "B", math.nan),
        (15, 2, "2020-09", "a", None),
        (16, 3, "2020-09", "a", 5.0),
        (17, 4, "2020-09", "a", None),
        (18, 4, "2020-13", "a", 1.0),
    ],
    "csv_files": [
        ("file_id", "folder", "file_name", "content"),
        (1, "f", "a.csv", "month\n2021-3\n 2021-04 \nNA\n"),
        (2, "f", "b.csv", "Date,v\n2021/3/7,1\n"),
        (3, "f", "c.csv", "month\n2021-03\n202104\n"),
        (4, "f", "d.csv", "month\n2021-03\n2021-13\n"),
        (5, "f", "e.csv", "month\n"),
        (6, "f", "f.csv", "year\n2021\n"),
    ],
}

EXPECTED = {
    panel.key_domains: [
        *((month, None, 2) for month in (NOV, DEC, JAN, FEB)),
        (None, "a", 5),
        (None, "b", 3),
    ],
    panel.duplicate_key_report: [
        (MAIN_TABLE, JAN, None, "a", None, 2),
        ("land_transactions", NOV, None, "a", None, 2),
        ("city_profiles", None, None, None, "Orv", 2),
    ],
    # Sector a has six rows: its November land record and January report have duplicate keys.
    # Sector b has eight because its city key is duplicated; the four in 2024 have a zero amount.
    # Columns: four from the panel, gdp, city, tier, and two each from land, search, plans and POI.
    panel.dataset_health: [(14, 15, AMOUNT, 0, 4, 4, 2, 6, 2)],
    deliveries.month_format_choice: [
        (1, "Y-M", 2, 0),
        (2, "Y/M/D", 1, 0),
        (3, "other", 2, 0),
        (4, "other", 2, 1),
        (5, None, 0, 0),
    ],
    scoring.prediction_counts: [
        (1, 14, 13, True),
        (2, 1, 1, True),
        (3, 1, 0, True),
        (4, 2, 1, False),
    ],
    # All training amounts are 10, so every forecast is 10. Actuals are 14 and 6 for a, and 0 for b.
    forecasting.forecast_metrics: [
        ("all", None, None, 4, math.sqrt(58), 7.0, 1 - 232 / 132),
        ("month", JAN, None, 2, math.sqrt(58), 7.0, 1 - 116 / 98),
        ("month", FEB, None, 2, math.sqrt(58), 7.0, 1 - 116 / 18),
        ("sector", None, "a", 2, 4.0, 4.0, 0.0),
        ("sector", None, "b", 2, 10.0, 10.0, None),
    ],
    features.side_column_features: [
        (NOV, "a", 10.0, None, None, None, None, None, None),
        (DEC, "a", 10.0, 2.0, 100.0, 30.0, 2.0, 100.0, 30.0),
        (JAN, "a", 14.0, None, None, 50.0, 2.0, 100.0, 40.0),
        (FEB, "a", 6.0, 4.0, None, None, 3.0, 100.0, 40.0),
        (NOV, "b", 10.0, None, None, None, None, None, None),
        (DEC, "b", 10.0, None, None, 30.0, None, None, 30.0),
        (JAN, "b", 0.0, None, None, 50.0, None, None, 40.0),
        (FEB, "b", 0.0, None, None, None, None, None, 40.0),
    ],
    # January has no orders with a non-null customer key, so lags skip that month.
    features.order_panel_features: [
        (NOV, "7", 3.0, None, None, None, None),
        (DEC, "7", 0.0, 3.0, None, None, None),
        (FEB, "7", 6.0, 0.0, None, None, None),
        (date(2024, 3, 1), "7", 0.0, 6.0, 3.0, 3.0, None),
        (NOV, "8", 0.0, None, None, None, None),
        (DEC, "8", 0.0, 0.0, None, None, None),
        (FEB, "8", 0.0, 0.0, None, None, None),
        (date(2024, 3, 1), "8", 5.0, 0.0, 0.0, 0.0, None),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("market")
    for name, (header, *rows) in TABLES.items():
        pq.write_table(pa.table(list(zip(*rows)), header), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, market, job):
    assert_same_rows(job(spark, market), EXPECTED[job])


def test_side_rows_are_deduplicated_by_completeness_then_greatest_value(spark, market):
    training_df = panel.training_table_unique(spark, market)
    columns = "amount city tier gdp land_area search_volume planned_units shops".split()
    assert_same_rows(
        training_df.select("month", "sector", *columns),
        [
            (NOV, "a", 10.0, "Ulm", 1, 5.0, 2.0, 30, None, 3),
            (DEC, "a", 10.0, "Ulm", 1, 5.0, None, 50, None, 3),
            (JAN, "a", 14.0, "Ulm", 1, None, 4.0, None, None, 3),
            (FEB, "a", 6.0, "Ulm", 1, None, None, None, None, 3),
            (NOV, "b", 10.0, "Orv", 3, 5.0, None, 30, None, None),
            (DEC, "b", 10.0, "Orv", 3, 5.0, None, 50, None, None),
            (JAN, "b", 0.0, "Orv", 3, None, None, None, 7, None),
            (FEB, "b", 0.0, "Orv", 3, None, None, None, 7, None),
        ],
    )


def test_preview_returns_first_ten_rows_by_sector_code_point_then_month(
    spark, market, next_is_one_more
):
    assert_same_rows(
        scoring.prediction_preview(spark, market, next_is_one_more),
        [
            (1, 1, 14, "B", "2021-12", 1.0),
            *(
                (1, month + 1, 13 - month, "a", f"2021-{month}", 1.0)
                for month in range(1, 10)
            ),
            (2, 1, 15, "a", "2020-09", 81.0),
        ],
    )
