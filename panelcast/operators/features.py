"""Lag and rolling features per series.

A :class:`Series` defines how rows are grouped and ordered; a :class:`Recipe` defines
which features to compute. Offsets are row-based, not time-based, and never cross series
boundaries. All features are computed with a single shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.columns import validate_required_columns, select_columns
from panelcast.functions import rolling
from panelcast.functions.dates import to_sortable_time
from panelcast.functions.numbers import finite, nan_to_null
from panelcast.functions.text import column
from panelcast.operators.pieces import (
    BORROWED,
    DEFAULT_CHUNK_ROWS,
    PIECE,
    GroupOrdering,
    estimate_row_counts,
    find_split_points,
)

SORTABLE_TIME_COLUMN = "_sortable_time"

# Spark recomputes a sliding frame's aggregate for every row. At this length and above, it is
# cheaper to do two extra sorts and build each window from two running aggregates.
LONG_WINDOW_THRESHOLD = 64

# Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions,
# but a task buffers its rows, with all intermediate columns, once per sort. Size by rows instead.
ROWS_PER_TASK = 250_000


def _normalize_tuple_fields(instance, *fields: str) -> None:
    """Convert the given fields from sequences or scalars to deduplicated tuples."""
    for field in fields:
        value = getattr(instance, field)
        values = (
            (value,) if isinstance(value, (str, int)) else tuple(dict.fromkeys(value))
        )
        object.__setattr__(instance, field, values)


@dataclass(frozen=True)
class Series:
    """Defines a series as the rows with the same ``keys``, ordered by ``time``.

    Attributes:
        keys: One or more columns that identify a series.
        time: A date, timestamp or numeric column, or a string column of times or months.
        tiebreak: Columns that break ties on time, always sorted ascending.
        ascending: If False, reverses the time order so that features use later rows.
        piece_rows: Series much longer than this are processed in chunks. None skips size
            estimation, for series known to be short, such as those with one row per month.
    """

    keys: Sequence[str]
    time: str
    tiebreak: Sequence[str] = ()
    ascending: bool = True
    piece_rows: int | None = DEFAULT_CHUNK_ROWS

    def __post_init__(self):
        _normalize_tuple_fields(self, "keys", "tiebreak")
        if not self.keys:
            raise ValueError("a series needs at least one key column")

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.time, *self.tiebreak]

    def with_time(self, rows: DataFrame) -> DataFrame:
        """Add a sortable time column, leaving the original column unchanged."""
        validate_required_columns(rows, [*self.keys, self.time])
        data_type = rows.schema[self.time].dataType
        return rows.withColumn(
            SORTABLE_TIME_COLUMN, to_sortable_time(column(self.time), data_type)
        )

    def ordering(self, value_columns: Sequence[str]) -> GroupOrdering:
        """Return the row ordering. Values break remaining ties, so partitioning has no effect."""
        return GroupOrdering(
            self.keys,
            SORTABLE_TIME_COLUMN,
            (*self.tiebreak, *value_columns),
            self.ascending,
        )

    def placeable(self, rows: DataFrame) -> DataFrame:
        """Filter to rows with non-null keys and a parseable time."""
        valid_df = self.with_time(rows)
        for name in (*self.keys, SORTABLE_TIME_COLUMN):
            valid_df = valid_df.filter(column(name).isNotNull())
        return valid_df.drop(SORTABLE_TIME_COLUMN)


@dataclass(frozen=True)
class _WindowFrame:
    """A frame of ``length`` values of ``source``, ending ``shift`` rows before the current row."""

    source: str
    length: int
    shift: int


@dataclass(frozen=True)
class Recipe:
    """Defines the lags and rolling window statistics to compute for each column.

    Attributes:
        columns: The numeric columns to derive features from.
        lags: Row offsets to look back; 0 copies the value and a negative lag looks ahead.
        windows: Window lengths in rows.
        statistics: Names from :data:`panelcast.functions.rolling.STATISTICS`.
        min_periods: Minimum number of valid values in a window; defaults to the window length.
        shift: Offset from the end of the window to the current row; 0 includes the current row.
    """

    columns: Sequence[str]
    lags: Sequence[int] = (1,)
    windows: Sequence[int] = (3, 6)
    statistics: Sequence[str] = ("mean",)
    min_periods: int | None = None
    shift: int = 1

    def __post_init__(self):
        _normalize_tuple_fields(self, "columns", "lags", "windows", "statistics")
        unknown = [name for name in self.statistics if name not in rolling.STATISTICS]
        if unknown:
            raise ValueError(
                f"unknown statistics {unknown}; use {sorted(rolling.STATISTICS)}"
            )
        for length in self.windows:
            if length < 1:
                raise ValueError(f"window length {length} is not positive")
            if not 0 <= self._minimum(length) <= length:
                raise ValueError(
                    f"min_periods {self.min_periods} is not within 0 to {length}"
                )

    @property
    def feature_names(self) -> list[str]:
        """Output names: lags by column, then rolling features by column, window and statistic."""
        return [name for name, *_ in (*self.lag_features(), *self.rolling_features())]

    @property
    def rows_behind(self) -> int:
        """Maximum number of preceding rows that a row's features can depend on."""
        return max([0, *self.lags, *(max(self.shift, 0) + n - 1 for n in self.windows)])

    @property
    def rows_ahead(self) -> int:
        """Maximum number of following rows that a row's features can depend on."""
        return max(
            [0, *(-lag for lag in self.lags), -self.shift if self.windows else 0]
        )

    def lag_features(self) -> Iterator[tuple[str, str, int]]:
        for source in self.columns:
            for lag in self.lags:
                yield f"{source}_lag{lag}", source, lag

    def rolling_features(self) -> Iterator[tuple[str, _WindowFrame, str, int]]:
        for source in self.columns:
            for length in self.windows:
                frame = _WindowFrame(source, length, self.shift)
                min_periods = self._minimum(length)
                for statistic in self.statistics:
                    name = f"{source}_roll{statistic}{length}_s{self.shift}_mp{min_periods}"
                    yield name, frame, statistic, min_periods

    def _minimum(self, length: int) -> int:
        return length if self.min_periods is None else self.min_periods


def add_features(
    rows: DataFrame, series: Series, *specs: Recipe, cut_like: DataFrame | None = None
) -> DataFrame:
    """Append the features from one or more specs, preserving all input rows and columns.

    NaN is treated as null. Infinite values are copied by lags but excluded from windows. A
    feature is null if the rows it needs don't exist. Rows with a null key form their own series.

    Args:
        cut_like: A cheaper DataFrame used to detect long series when ``rows`` is expensive to
            compute. Each series in ``rows`` must contain all of its rows from ``cut_like``.
    """
    source_columns = list(
        dict.fromkeys(name for spec in specs for name in spec.columns)
    )
    validate_required_columns(rows, [*series.columns, *source_columns])
    ordering = series.ordering(source_columns)

    split_points, n_tasks = None, 1
    if series.piece_rows is not None:
        sizing_df = series.with_time(rows if cut_like is None else cut_like)
        row_counts = estimate_row_counts(
            select_columns(sizing_df, series.keys), ordering, series.piece_rows
        )
        n_tasks = math.ceil(row_counts[0] / ROWS_PER_TASK)
        split_points = find_split_points(
            sizing_df,
            ordering,
            series.piece_rows,
            behind=max(spec.rows_behind for spec in specs),
            ahead=max(spec.rows_ahead for spec in specs),
            sizes=row_counts,
        )
    if split_points is None:
        unchunked_df = (
            _repartition_by_keys(rows, n_tasks, series.keys) if n_tasks > 1 else rows
        )
        features_df = _derive(series.with_time(unchunked_df), ordering, [], specs)
    else:
        # Repartition ahead of the window to keep intermediate columns out of the shuffle.
        chunked_df = split_points.assign(series.with_time(rows)).drop(
            SORTABLE_TIME_COLUMN
        )
        chunked_df = _repartition_by_keys(chunked_df, n_tasks, [*series.keys, PIECE])
        features_df = _derive(series.with_time(chunked_df), ordering, [PIECE], specs)
        features_df = features_df.filter(~F.col(BORROWED))
    feature_names = [name for spec in specs for name in spec.feature_names]
    return select_columns(features_df, [*rows.columns, *feature_names])


def _repartition_by_keys(
    rows: DataFrame, n_tasks: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by key into at least ``n_tasks`` partitions; Spark decides if one is enough."""
    if n_tasks <= 1:
        return rows.repartition(*map(column, keys))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(math.ceil(n_tasks / n_cores) * n_cores, *map(column, keys))


def _derive(
    rows: DataFrame,
    ordering: GroupOrdering,
    extra_keys: Sequence[str],
    specs: Sequence[Recipe],
) -> DataFrame:
    """Compute lags and window aggregates, then derive rolling features from the aggregates."""
    window = ordering.window(*extra_keys)
    rolling_features = [
        feature for spec in specs for feature in spec.rolling_features()
    ]
    required_aggregates = {
        frame: rolling.get_required_aggregates(
            statistic for _, other, statistic, _ in rolling_features if other == frame
        )
        for _, frame, _, _ in rolling_features
    }
    frame_columns = {frame: f"_frame{i}" for i, frame in enumerate(required_aggregates)}
    long_frames = [
        frame
        for frame, aggregates in required_aggregates.items()
        if frame.length >= LONG_WINDOW_THRESHOLD
        and frame.shift >= 0
        and set(aggregates) <= set(rolling.MERGEABLE_AGGREGATES)
    ]

    window_exprs = {"_number": F.row_number().over(window)}
    for spec in specs:
        for name, source, lag in spec.lag_features():
            window_exprs[name] = F.lag(nan_to_null(column(source)), lag).over(window)
    for frame, aggregates in required_aggregates.items():
        if frame not in long_frames:
            sliding_window = window.rowsBetween(
                -frame.shift - frame.length + 1, -frame.shift
            )
            window_exprs[frame_columns[frame]] = _aggregate_window(
                frame, aggregates, sliding_window
            )
    rows = rows.withColumns(window_exprs)
    for frame in long_frames:
        rows = _with_long_window(
            rows, [*ordering.keys, *extra_keys], frame, frame_columns[frame]
        )

    features = {
        name: _compute_statistic(
            statistic, F.col(frame_columns[frame]), F.col("_number"), min_periods
        )
        for name, frame, statistic, min_periods in rolling_features
    }
    return rows.withColumns(features)


def _compute_statistic(
    name: str,
    aggregates: rolling.WindowAggregates,
    row_number: Column,
    min_periods: int,
) -> Column:
    # Zero is a valid count, so for "count" min_periods applies to rows seen, not valid values.
    n_observations = row_number if name == "count" else aggregates["count"]
    return F.when(
        n_observations >= min_periods, rolling.STATISTICS[name].formula(aggregates)
    )


def _aggregate_window(
    frame: _WindowFrame, aggregates: Sequence[str], window: WindowSpec
) -> Column:
    finite_value = finite(column(frame.source))
    return F.struct(
        *(
            rolling.AGGREGATES[name](finite_value).over(window).alias(name)
            for name in aggregates
        )
    )


def _with_long_window(
    rows: DataFrame, keys: Sequence[str], frame: _WindowFrame, output_column: str
) -> DataFrame:
    """Add a window's aggregates at a per-row cost independent of the window length.

    The series is split into blocks of the window length. Each window is then a suffix of one
    block plus a prefix of the next, and both are running aggregates within a block.
    """
    key_columns = [column(key) for key in keys]
    block_window = Window.partitionBy(*key_columns, "_block")
    suffix_window = block_window.orderBy(F.desc("_number")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_window = block_window.orderBy("_number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    series_window = Window.partitionBy(*key_columns).orderBy("_block", "_number")

    merged_aggregates = rolling.merge_aggregates(F.col("_early"), F.col("_late"))
    return (
        rows.withColumn("_block", F.floor((F.col("_number") - 1) / frame.length))
        .withColumn(
            "_early",
            _aggregate_window(frame, rolling.MERGEABLE_AGGREGATES, suffix_window),
        )
        .withColumn(
            "_late",
            _aggregate_window(frame, rolling.MERGEABLE_AGGREGATES, prefix_window),
        )
        .withColumns(
            {
                "_early": F.lag("_early", frame.shift + frame.length).over(
                    series_window
                ),
                "_late": F.lag("_late", frame.shift).over(series_window),
            }
        )
        .withColumn(
            output_column,
            F.struct(*(expr.alias(name) for name, expr in merged_aggregates.items())),
        )
    )


def build_next_row_features(
    spec: Recipe, history: Mapping[str, Column]
) -> dict[str, Column]:
    """Build features for the next row of a series from arrays of past values, newest first."""
    if min([*spec.lags, *(spec.shift for _ in spec.windows)], default=1) < 1:
        raise ValueError(
            "the features of a row yet to come can only look at earlier rows"
        )
    features = {
        name: nan_to_null(F.get(history[source], lag - 1))
        for name, source, lag in spec.lag_features()
    }
    for name, frame, statistic, min_periods in spec.rolling_features():
        values = history[frame.source]
        aggregates = rolling.compute_aggregates(
            F.transform(F.slice(values, frame.shift, frame.length), finite)
        )
        features[name] = _compute_statistic(
            statistic, aggregates, F.array_size(values) + 1, min_periods
        )
    return features


def fill_zero(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace missing (null or NaN) feature values with zero."""
    zero = F.lit(0.0)
    return rows.withColumns(
        {n: F.coalesce(nan_to_null(column(n)), zero) for n in features}
    )


def drop_warmup(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with any missing (null or NaN) feature to exclude them from training."""
    for name in features:
        rows = rows.filter(nan_to_null(column(name)).isNotNull())
    return rows


MISSING_FEATURE_POLICIES = {"fill_zero": fill_zero, "drop_warmup": drop_warmup}
