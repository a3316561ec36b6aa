"""Test that stored results are independent of arrival order, batching and restarts."""

import itertools
import random
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.cli import main
from panelcast.ml.forecaster import Forecaster, add_panel_features
from panelcast.ml.linear import LeastSquares
from panelcast.operators.features import Recipe, add_features
from panelcast.operators.panel import build_series_panel
from panelcast.plans import panel, refresh, refresh_sql
from panelcast.plans.features import HOLDOUT_START, SECTOR_DEAL_SERIES
from panelcast.sources import files
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import (
    MAIN_TABLE,
    STREAM_SCHEMAS,
    create_small_dataframe,
    read_table_stream,
)
from panelcast.streaming.feature_store import FeatureStore
from panelcast.streaming.reports import AmountUpsertJob, ForecastRefreshJob
from panelcast.streaming.series import SeriesFeaturesJob, SeriesHistoryJob
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    month_from_offset,
    collect_rows,
)

JOB_CASES = [
    (
        refresh.stream_panel_upsert,
        MAIN_TABLE,
        "reported_at",
        refresh_sql.CURRENT_AMOUNTS,
    ),
    (
        refresh.stream_forecast_refresh,
        MAIN_TABLE,
        "reported_at",
        refresh_sql.CURRENT_FORECASTS,
    ),
    (refresh.stream_history_tail, "resale_deals", "date", refresh_sql.LAST_DEALS),
    (
        refresh.stream_lag_features,
        "resale_deals",
        "date",
        refresh_sql.CURRENT_PRICE_FEATURES,
    ),
    (
        refresh.score_stream,
        "scoring_requests",
        "received_at",
        refresh_sql.REQUEST_PREDICTIONS,
    ),
    (
        refresh.stream_request_counts,
        "scoring_requests",
        "received_at",
        refresh_sql.DAILY_TRAFFIC,
    ),
]
REPORTS_SCHEMA = "month date, sector string, amount double, reported_at timestamp_ntz"


def split_into_batches(table, time_column: str, num_batches: int = 4):
    """Split a table into time-ordered batches, delaying about a third of the rows by one batch."""
    rng = random.Random(1)
    sorted_table = table.sort_by(time_column)
    batch_ids = [
        i * (num_batches - 1) // len(table) + (rng.random() < 1 / 3)
        for i in range(len(table))
    ]
    return [
        sorted_table.filter([batch_id == target_id for batch_id in batch_ids])
        for target_id in range(num_batches)
    ]


def inject_manifest_failure(monkeypatch, after_writing: bool):
    original_write = files.write_document

    def failing_write(*args):
        if after_writing:
            original_write(*args)
        raise OSError("stopped by the test")

    monkeypatch.setattr(files, "write_document", failing_write)


@pytest.mark.parametrize(
    ("job", "name", "time", "sql"),
    JOB_CASES,
    ids=[job[0].__name__ for job in JOB_CASES],
)
def test_results_are_unaffected_by_late_data_restarts_and_crashes(
    spark, odd_dir, tmp_path, job, name, time, sql
):
    run_job = partial(job, spark, str(tmp_path), output=str(tmp_path / "state"))
    if job in (refresh.score_stream, refresh.stream_forecast_refresh):
        train_filter = (
            F.lit(True)
            if job is refresh.score_stream
            else F.col("month") < HOLDOUT_START
        )
        forecaster = Forecaster.fit(
            panel.series_panel(spark, odd_dir).filter(train_filter), LeastSquares()
        )
        forecaster.save(str(tmp_path / "model"))
        run_job = partial(run_job, model=str(tmp_path / "model"))
    source_dir = tmp_path / f"{name}.parquet"
    source_dir.mkdir()

    table = pq.read_table(Path(odd_dir) / source_dir.name)
    for batch_id, batch in enumerate(
        [table.slice(0, 0), *split_into_batches(table, time)]
    ):
        pq.write_table(batch, source_dir / f"{batch_id}.parquet")
        if batch_id in (2, 3):
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                inject_manifest_failure(patch, after_writing=batch_id == 3)
                run_job()
        result = run_job()
    assert_matches_sql(result, sql, odd_dir)


def test_restatements_are_appended_then_compacted(spark, tmp_path):
    def ingest_report(amount: str, day: int):
        report = ("2020-01", "a", None, None, amount, datetime(2020, 2, day))
        df = create_small_dataframe(spark, [report], STREAM_SCHEMAS[MAIN_TABLE])
        df.write.parquet(str(tmp_path / f"{MAIN_TABLE}.parquet"), mode="append")
        source = read_table_stream(spark, str(tmp_path), MAIN_TABLE)
        job = AmountUpsertJob(source, str(tmp_path / "state"), max_additions=2)
        [(current_amount,)] = collect_rows(job.catch_up().select("amount"))
        return current_amount, job.cells.snapshot().read().count()

    reports = [("1", 5), ("2", 9), ("3", 7), ("4", 1)]
    assert [ingest_report(*report) for report in reports] == [
        (1, 1),
        (2, 2),
        (2, 3),
        (2, 1),
    ]


def test_late_deal_rewrites_only_nearby_partitions(spark, tmp_path):
    def ingest_deals(*deals):
        rows = [
            (row_id, event_time, "a", None, None, float(row_id), None)
            for row_id, event_time in deals
        ]
        df = create_small_dataframe(spark, rows, STREAM_SCHEMAS["resale_deals"])
        df.write.parquet(str(tmp_path / "resale_deals.parquet"), mode="append")
        source = read_table_stream(spark, str(tmp_path), "resale_deals")
        feature_spec = Recipe("deal_price", windows=())
        job = SeriesFeaturesJob(
            source, str(tmp_path / "state"), SECTOR_DEAL_SERIES, feature_spec
        )
        lags = dict(collect_rows(job.catch_up().select("row_id", "deal_price_lag1")))
        return lags, job.features.snapshot().folders

    lags, folders = ingest_deals(
        *((month, datetime(2020, month, 1)) for month in range(1, 13))
    )
    updated_lags, updated_folders = ingest_deals((99, datetime(2020, 2, 15)))
    assert updated_lags == lags | {99: 2.0, 3: 99.0}
    assert {
        partition
        for partition in updated_folders
        if updated_folders[partition] != folders[partition]
    } == {202002, 202003, 202004}


def test_new_month_advances_forecast_for_sectors_without_new_reports(
    spark, next_is_one_more, tmp_path
):
    def ingest_reports(*reports):
        rows = [
            (month, sector, None, None, amount, None)
            for month, sector, amount in reports
        ]
        df = create_small_dataframe(spark, rows, STREAM_SCHEMAS[MAIN_TABLE])
        df.write.parquet(str(tmp_path / f"{MAIN_TABLE}.parquet"), mode="append")
        source = read_table_stream(spark, str(tmp_path), MAIN_TABLE)
        job = ForecastRefreshJob(
            source, str(tmp_path / "state"), next_is_one_more, bucket_rows=1
        )
        return job.catch_up()

    february = month_from_offset(1)
    march = month_from_offset(2)
    assert collect_rows(ingest_reports(("unknown", "a", "1"))) == []
    assert_same_rows(
        ingest_reports(("2020-01", "b", "5")),
        [("a", february, 1.0), ("b", february, 6.0)],
    )
    assert_same_rows(
        ingest_reports(("2020-01", "a", "3")),
        [("a", february, 4.0), ("b", february, 6.0)],
    )
    assert_same_rows(
        ingest_reports(("2020-02", None, "9")), [("a", march, 1.0), ("b", march, 1.0)]
    )


def test_requests_are_deduplicated_across_restarts(
    spark, next_is_one_more, tmp_path, capsys
):
    request = (1, datetime(2025, 1, 1), "csv", "year_month,sector\n2020-09,a\n")
    for _ in range(2):
        log_df = create_small_dataframe(
            spark, [request], STREAM_SCHEMAS["scoring_requests"]
        )
        log_df.write.parquet(str(tmp_path / "scoring_requests.parquet"), mode="append")
        main(["follow", next_is_one_more, str(tmp_path), str(tmp_path / "state")])
        assert "|ok    |1    |" in capsys.readouterr().out
    scored_df = refresh.score_stream(
        spark, str(tmp_path), next_is_one_more, str(tmp_path / "state")
    )
    assert collect_rows(scored_df) == [(1, 1, "a", "2020-09", 81.0)]


def test_feature_store_matches_full_rebuild_after_each_batch(spark, tmp_path):
    early = datetime(2023, 1, 1)
    late = datetime(2024, 1, 1)
    batches = [
        [(None, "only named", 1.0, None)],
        [(month_from_offset(n), "a", float(n), early) for n in range(20) if n != 4],
        [
            (month_from_offset(19), "a", -1.0, late),
            (month_from_offset(1), "a", 99.0, None),
        ],
        [(month_from_offset(18), "newcomer", -7.0, None)],
        [
            (month_from_offset(4), None, 1.0, None),
            (month_from_offset(17), "newcomer", -2.0, None),
        ],
    ]
    store = FeatureStore(spark, str(tmp_path))
    versions = []
    for batch, cumulative_rows in zip(batches, itertools.accumulate(batches)):
        versions.append(
            store.merge(create_small_dataframe(spark, batch, REPORTS_SCHEMA))
        )
        rebuilt_df = add_panel_features(
            build_series_panel(
                create_small_dataframe(spark, cumulative_rows, REPORTS_SCHEMA)
            ).drop("year")
        )
        assert_same_rows(store.read(), rebuilt_df)

    expected = collect_rows(store.read(since=versions[1]))
    assert sum(row[-1] for row in expected) == 20 + 2
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        inject_manifest_failure(patch, after_writing=False)
        store.merge(
            create_small_dataframe(
                spark, [(month_from_offset(30), "lost", 1.0, None)], REPORTS_SCHEMA
            )
        )
    store.merge(create_small_dataframe(spark, batches[2] + batches[3], REPORTS_SCHEMA))
    assert_same_rows(store.read(since=versions[1]), expected)


def test_merge_preserves_other_partitions_and_earlier_versions(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), StructType.fromDDL("id bigint"), F.col("id") % 3
    )
    snapshot_v0 = table.snapshot().commit(0, spark.range(6))
    snapshot_v0.merge(1, spark.range(3, 10, 3), lambda df: df.distinct())
    snapshot_v1 = table.snapshot()
    assert [
        snapshot_v1.folders[partition] == snapshot_v0.folders[partition]
        for partition in range(3)
    ] == [False, True, True]
    assert_same_rows(snapshot_v1.read(), zip([*range(7), 9]))
    assert_same_rows(table.snapshot(before=1).read(), zip(range(6)))
    assert table.unused_folders() == []
    snapshot_v1.commit(2, spark.range(0))
    assert table.unused_folders() == [f"{tmp_path}/data/{snapshot_v0.folders[0][0]}"]
    with pytest.raises(ValueError, match="was made with"):
        replace(table, settings="4 buckets").snapshot()


def create_deals_df(spark, row_ids):
    """Create deals every other day for 200 sectors; negative IDs fall on the days in between."""
    day_by_id = {n: 1 + abs(n) // 200 * 2 + (n < 0) for n in row_ids}
    rows = [
        (n, datetime(2020, 1, day), str(n % 200), float(n))
        for n, day in day_by_id.items()
    ]
    schema = "row_id bigint, date timestamp_ntz, sector_id string, deal_price double"
    return create_small_dataframe(spark, rows, schema)


def count_rows_written(table_dir: Path, version: int) -> int:
    return sum(
        pq.read_metadata(f).num_rows
        for f in table_dir.glob(f"data/{version}-*/*/*.parquet")
    )


def test_late_deal_writes_only_changed_rows_until_compaction(spark, tmp_path):
    feature_spec = Recipe("deal_price", windows=3)
    batches = [range(3000), [-600], [-2800], [-1000]]
    job = SeriesFeaturesJob(
        create_deals_df(spark, []),
        str(tmp_path),
        SECTOR_DEAL_SERIES,
        feature_spec,
        max_additions=2,
    )
    for version, row_ids in enumerate(batches):
        job.apply(create_deals_df(spark, row_ids), version)
        cumulative_df = create_deals_df(spark, itertools.chain(*batches[: version + 1]))
        rebuilt_df = add_features(cumulative_df, SECTOR_DEAL_SERIES, feature_spec)
        assert_same_rows(job.read().select(rebuilt_df.columns), rebuilt_df)
    assert (
        count_rows_written(tmp_path / "features", 1)
        == 4
        >= count_rows_written(tmp_path / "features", 2)
    )
    assert len(job.features.snapshot().folders[202001]) == 1


def test_bucket_count_doubles_to_bound_write_amplification(spark, tmp_path):
    feature_spec = Recipe("deal_price", windows=6)
    job = SeriesHistoryJob(
        create_deals_df(spark, []),
        str(tmp_path),
        SECTOR_DEAL_SERIES,
        feature_spec,
        bucket_rows=100,
    )
    for version, row_ids in enumerate([range(150), range(150, 3000), [-2800]]):
        job.apply(create_deals_df(spark, row_ids), version)
    assert [job.tails.snapshot(before=n).notes["buckets"] for n in (1, 2, 3)] == [
        2,
        16,
        16,
    ]
    assert (
        count_rows_written(tmp_path / "tails", 2) < 150
        and job.read().count() == 200 * 6
    )
    assert (
        job.read().filter("sector_id = '0' AND steps_back = 1").first().row_id == -2800
    )


def test_appends_are_compacted_to_bound_folder_count(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), StructType.fromDDL("id bigint"))
    for version in range(66):
        df = spark.range(version, version + 1, 1, 1)
        assert len(table.snapshot(before=version).append(version, df).folders[0]) <= 14
    assert len(table.snapshot().folders[0]) == 3
    assert_same_rows(table.snapshot().read(), zip(range(66)))
    assert sum(count_rows_written(tmp_path, version) for version in range(66)) < 3 * 66
