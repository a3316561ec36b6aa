"""Streaming jobs for scoring request logs, where duplicates may arrive arbitrarily late."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.ml.forecaster import Forecaster
from panelcast.scoring.requests import decode_requests, score_requests, validate
from panelcast.sources.stored_table import StoredTable, day_partition
from panelcast.streaming.job import StreamJob
from panelcast.workspace import cached

_OUTCOMES_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, kind string, status string, "
    "n_rows_input bigint, n_rows_pred bigint, error string"
)
_PREDICTIONS_SCHEMA = "request_id bigint, record_no int, sector string, year_month string, prediction double"
_TOTALS_SCHEMA = (
    "day date, kind string, status string, "
    "n_requests bigint, n_rows_input bigint, n_rows_pred bigint"
)


class _RequestJob(StreamJob):
    """Processes each request once and records its outcome: row counts or a rejection reason.

    The outcomes table also serves as deduplication state. A duplicate has the same ``received_at``
    as the original, so only that day's partition is read and no state accumulates on executors.
    """

    def __init__(self, log_df: DataFrame, path: str):
        super().__init__(log_df, path)
        schema = StructType.fromDDL(_OUTCOMES_SCHEMA)
        partition = day_partition(F.col("received_at"))
        self.outcomes = StoredTable(self.spark, f"{path}/outcomes", schema, partition)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        previous = self.outcomes.snapshot(before=version)
        if affected_parts := previous.touched_by(batch_df):
            batch_df = batch_df.join(
                previous.read(affected_parts),
                ["request_id", "received_at"],
                "left_anti",
            )
        with cached(validate(decode_requests(batch_df))) as validated_df:
            self.handle(validated_df, version)
            previous.append(version, validated_df)

    @abstractmethod
    def handle(self, validated_df: DataFrame, version: int) -> None:
        """Process the requests not seen in any earlier micro-batch."""


class RequestScoringJob(_RequestJob):
    """Scores every record that has no amount, using a forecaster that is loaded once."""

    def __init__(self, log_df: DataFrame, path: str, model_path: str):
        super().__init__(log_df, path)
        self.forecaster = Forecaster.load(self.spark, model_path)
        schema = StructType.fromDDL(_PREDICTIONS_SCHEMA)
        self.predictions = StoredTable(self.spark, f"{path}/predictions", schema)

    def handle(self, validated_df: DataFrame, version: int) -> None:
        predictions_df = score_requests(validated_df, self.forecaster).filter(
            "to_predict"
        )
        self.predictions.snapshot(before=version).append(version, predictions_df)

    def read(self) -> DataFrame:
        return self.predictions.snapshot().read()


class RequestTotalsJob(_RequestJob):
    """Aggregates counts of requests, input rows and rows to predict by day, kind and status."""

    def __init__(self, log_df: DataFrame, path: str):
        super().__init__(log_df, path)
        schema = StructType.fromDDL(_TOTALS_SCHEMA)
        self.totals = StoredTable(self.spark, f"{path}/totals", schema, F.year("day"))

    def handle(self, validated_df: DataFrame, version: int) -> None:
        count_cols = ("n_requests", "n_rows_input", "n_rows_pred")
        sum_exprs = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols
        ]
        counts_df = validated_df.withColumns(
            {"day": F.col("received_at").cast("date"), "n_requests": F.lit(1)}
        )
        self.totals.snapshot(before=version).merge(
            version,
            counts_df,
            lambda df: df.groupBy("day", "kind", "status").agg(*sum_exprs),
        )

    def read(self) -> DataFrame:
        return self.totals.snapshot().read()
