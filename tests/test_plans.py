"""Test the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from panelcast.operators.merge import join_side_table
from panelcast.plans import deliveries, features, panel, scoring
from panelcast.scoring.batches import filter_accepted_batches, prepare_rows
from tests.support import get_query_plan, session_settings


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "job",
    [
        deliveries.csv_scan,
        scoring.validate_requests,
        scoring.features_with_history,
        panel.build_training_table,
        panel.training_table_unique,
        features.order_panel_features,
        features.rolling_min_periods,
    ],
)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, data_dir, job
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(job(spark, data_dir))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize("job", [features.feature_matrix, features.rolling_min_periods])
def test_all_features_share_one_shuffle(spark, data_dir, job):
    assert count_shuffles(get_query_plan(job(spark, data_dir))) == 1


def test_panel_features_reuse_gap_filling_shuffle(spark, data_dir):
    assert count_shuffles(get_query_plan(features.panel_features(spark, data_dir))) == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(features.rolling_mean(spark, data_dir))
    assert "PushedFilters: [IsNotNull(sector_id), IsNotNull(date)]" in plan
    assert "deal_price" not in plan


def test_history_tail_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 13, Partial",
        get_query_plan(features.history_tail(spark, data_dir)),
    )


def test_aqe_splits_skewed_batch_and_city_partitions(spark):
    id_col = F.col("id")
    skewed_key = F.when(id_col % 3 == 0, 0).otherwise(id_col)
    df = spark.range(30_000, numPartitions=8).select(
        skewed_key.alias("batch_id"),
        skewed_key.cast("string").alias("city"),
        F.when(skewed_key % 100 != 1, F.md5(id_col.cast("string"))).alias("sector"),
        F.lit("2025-01").alias("year_month"),
    )
    cities_df = df.select("city", F.col("batch_id").alias("size"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        prepared_df = prepare_rows(df)
        for joined_df in (
            filter_accepted_batches(prepared_df),
            join_side_table(prepared_df, cities_df, "towns", "most_complete"),
        ):
            joined_df.collect()
            assert "skew=true" in get_query_plan(joined_df)
