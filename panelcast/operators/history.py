"""Carry the trailing rows of each series from training into later batches."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import validate_required_columns, select_columns, union_by_name
from panelcast.functions.numbers import nan_to_null
from panelcast.functions.text import column
from panelcast.operators.features import (
    SORTABLE_TIME_COLUMN,
    Recipe,
    Series,
    add_features,
)
from panelcast.operators.pieces import GroupOrdering

STEPS_BACK = "steps_back"

_TAIL_SALT_BUCKETS = 256


def get_history_tail(df: DataFrame, series: Series, feature_spec: Recipe) -> DataFrame:
    """Return the trailing rows of each series needed to compute features for later rows.

    Only the series and feature input columns are kept; ``steps_back`` is 1 for the last row.
    Spark's window group limit trims each series before the shuffle, so skewed series add no
    cost. If the lookback exceeds that optimization's threshold, a salted first pass trims instead.
    """
    required_columns = [*series.columns, *feature_spec.columns]
    validate_required_columns(df, required_columns)
    ordering = series.ordering(feature_spec.columns)

    def take_last_rows(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            ordering.window(*partition_columns, reverse=True)
        )
        ranked = candidates.withColumn(STEPS_BACK, row_number)
        return ranked.filter(F.col(STEPS_BACK) <= feature_spec.rows_behind)

    tail = series.with_time(select_columns(df, required_columns))
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if feature_spec.rows_behind > int(group_limit_threshold):
        salt = F.pmod(F.xxhash64(ordering.place()), F.lit(_TAIL_SALT_BUCKETS))
        tail = take_last_rows(tail.withColumn("_salt", salt), "_salt")
    tail = take_last_rows(tail).withColumns(
        {name: nan_to_null(column(name)) for name in feature_spec.columns}
    )
    return select_columns(tail, [*required_columns, STEPS_BACK])


def prepend_history(
    df: DataFrame, history: DataFrame, series: Series, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Prepend the history that precedes each series' first row, flagged as ``is_history``.

    History at or after that row is excluded: the batch has its own version of those rows, and
    a duplicate would leak a row's own value into its lag. Equal times are ordered by the tiebreak
    columns if the history has them, and otherwise count as the same row. Each batch identified by
    ``batch_keys`` gets its own copy of the history. The join uses only one row per batch and
    series, and is an inner join so that adaptive query execution (AQE) can split a hot key.
    """
    tiebreak_columns = (
        series.tiebreak if set(series.tiebreak) <= set(history.columns) else ()
    )
    ordering = GroupOrdering(
        series.keys, SORTABLE_TIME_COLUMN, tiebreak_columns, series.ascending
    )
    keys = {f"_key{i}": column(key) for i, key in enumerate(series.keys)}
    series_starts = _find_group_starts(
        series.with_time(df).withColumns(keys), [*batch_keys, *keys], ordering
    )

    prior_history = (
        series_starts.join(
            series.with_time(history),
            [key.eqNullSafe(F.col(alias)) for alias, key in keys.items()],
        )
        .filter(
            F.col(SORTABLE_TIME_COLUMN).isNotNull()
            & ordering.is_after(F.col("_start"), ordering.place())
        )
        .drop(*keys, SORTABLE_TIME_COLUMN, "_start", STEPS_BACK)
    )
    return union_by_name(
        [
            df.withColumn("is_history", F.lit(False)),
            prior_history.withColumn("is_history", F.lit(True)),
        ]
    )


def _find_group_starts(
    df: DataFrame, group_keys: Sequence[str], ordering: GroupOrdering
) -> DataFrame:
    """Return the sort key of each group's first row with a non-null time, as ``_start``."""
    group_keys, time = [column(name) for name in group_keys], column(ordering.first)
    candidates = df.withColumn("_start", F.when(time.isNotNull(), ordering.place()))
    if ordering.ascending:
        return candidates.groupBy(group_keys).agg(F.min("_start").alias("_start"))
    # Tiebreak columns sort ascending even when time sorts descending.
    first_per_time = candidates.groupBy(*group_keys, time).agg(
        F.min("_start").alias("_start")
    )
    return first_per_time.groupBy(group_keys).agg(F.max("_start").alias("_start"))


def add_features_with_history(
    df: DataFrame,
    history: DataFrame,
    series: Series,
    feature_spec: Recipe,
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    """Add features to new rows, using each series' history for the lookback.

    Series without history are cold-started, batches are processed independently, and history
    rows are not returned.
    """
    validate_required_columns(df, [*batch_keys, *series.columns, *feature_spec.columns])
    with_history = prepend_history(df, history, series, batch_keys)
    batch_series = replace(series, keys=(*batch_keys, *series.keys))
    with_features = add_features(with_history, batch_series, feature_spec, cut_like=df)
    return with_features.filter(~F.col("is_history")).drop("is_history")
