"""Batch scoring.

A batch contains both actuals (months with an amount) and months to predict (no amount). Each
sector's series is seeded with the forecaster's history. Batches are independent and predictions
are not fed back as inputs, so any number of batches can be scored in one pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelcast.columns import validate_required_columns
from panelcast.functions.dates import detect_month
from panelcast.functions.numbers import finite, nan_to_null, parse_number
from panelcast.functions.text import column, normalize_sector
from panelcast.ml.forecaster import LABEL, Forecaster
from panelcast.operators.features import Recipe, Series
from panelcast.operators.history import add_features_with_history
from panelcast.operators.pieces import DEFAULT_CHUNK_ROWS
from panelcast.operators.skew import build_lookup_table
from panelcast.sources.csv_files import read_csv
from panelcast.sources.sinks import write_json, write_parquet

# Input column names. The amount column is optional.
YEAR_MONTH = "year_month"
SECTOR = "sector"
AMOUNT = "amount_new_house_transactions"

PREVIEW_ROWS = 10

# A record's position in its file; breaks ties between duplicate months when ``row_id`` is absent.
_FILE_POSITION_COLUMN = "_place_in_file"


def prepare_rows(df: DataFrame) -> DataFrame:
    """Add the parsed ``month``, cleaned ``amount`` and ``to_predict`` flag to the input rows.

    If the amount column is missing, every row is flagged for prediction. If ``batch_id`` is
    missing, all rows form a single batch.
    """
    validate_required_columns(df, [YEAR_MONTH, SECTOR])
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(0).cast("bigint"))
    input_amount = F.lit(None)
    if AMOUNT in df.columns:
        is_string = isinstance(df.schema[AMOUNT].dataType, StringType)
        input_amount = (
            parse_number(column(AMOUNT))
            if is_string
            else column(AMOUNT).try_cast("double")
        )
    return df.withColumns(
        {
            "month": detect_month(F.col(YEAR_MONTH)),
            LABEL: finite(input_amount),
            "to_predict": nan_to_null(input_amount).isNull(),
        }
    )


def _get_rejection_reason() -> Column:
    """Return an expression for a prepared row's rejection reason, null if the row is valid."""
    return F.when(F.col(SECTOR).isNull(), "null sector").when(
        F.col("month").isNull(), "unreadable year_month"
    )


def summarize_batches(prepared_df: DataFrame) -> DataFrame:
    """Return each batch's input and to-predict row counts, acceptance flag and rejection reasons."""
    return prepared_df.groupBy("batch_id").agg(
        F.count("*").alias("n_rows_input"),
        F.count_if("to_predict").alias("n_rows_pred"),
        (F.count(_get_rejection_reason()) == 0).alias("accepted"),
        F.array_join(F.sort_array(F.collect_set(_get_rejection_reason())), ", ").alias(
            "reason"
        ),
    )


def filter_accepted_batches(prepared_df: DataFrame) -> DataFrame:
    """Drop batches that contain an invalid row, since it would shift all subsequent lags."""
    rejected_df = build_lookup_table(
        prepared_df.filter(_get_rejection_reason().isNotNull()),
        ["batch_id"],
        F.count("*"),
    )
    return prepared_df.join(rejected_df, "batch_id", "left_anti").select(
        *map(column, prepared_df.columns)
    )


def add_batch_features(
    prepared_df: DataFrame,
    history_df: DataFrame,
    feature_spec: Recipe,
    batch_col: str = "batch_id",
    order_col: str = "row_id",
    piece_rows: int | None = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add features per batch and sector (not normalized), ordered by month and ``order_col``."""
    tiebreak_cols = [
        name
        for name in (order_col, _FILE_POSITION_COLUMN)
        if name in prepared_df.columns
    ]
    series_spec = Series(SECTOR, "month", tiebreak_cols, piece_rows=piece_rows)
    return add_features_with_history(
        prepared_df, history_df, series_spec, feature_spec, [batch_col]
    )


def score_rows(df: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Return all prepared rows of the accepted batches with their features and predictions."""
    accepted_df = filter_accepted_batches(prepare_rows(df))
    features_df = add_batch_features(accepted_df, forecaster.history, forecaster.recipe)
    return forecaster.regressor.predict(features_df)


def position_in_batch(batch_col: str, order_col: str) -> Column:
    """Return the row number within each batch, ordered by sector, month and ``order_col``."""
    return F.row_number().over(
        Window.partitionBy(batch_col).orderBy(SECTOR, "month", order_col)
    )


def preview_predictions(
    scored_df: DataFrame, batch_col: str = "batch_id", order_col: str = "row_id"
) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` predictions of each batch, with their ``position``.

    Spark applies the per-batch limit before the shuffle, so very large batches remain cheap.
    """
    ranked_df = scored_df.filter("to_predict").withColumn(
        "position", position_in_batch(batch_col, order_col)
    )
    return ranked_df.filter(F.col("position") <= PREVIEW_ROWS)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring input by file extension: ``.csv``, ``.json`` envelopes, otherwise Parquet."""
    if path.endswith(".csv"):
        return read_csv(
            spark, path, text_columns=[YEAR_MONTH], place_column=_FILE_POSITION_COLUMN
        )
    if path.endswith(".json"):
        envelopes_df = spark.read.json(
            path, multiLine=True, primitivesAsString=True, mode="FAILFAST"
        )
        validate_required_columns(envelopes_df, ["rows"])
        records_df = envelopes_df.select("_metadata.file_path", F.posexplode("rows"))
        return records_df.select(
            "col.*", F.struct("file_path", "pos").alias(_FILE_POSITION_COLUMN)
        )
    return spark.read.parquet(path)


def score_table(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    clean_sectors: bool = False,
) -> DataFrame:
    """Score the batches at ``input_path`` and return the written rows.

    Writes all rows of the accepted batches to ``scored``, and the IDs and rejection reasons of
    the other batches to ``rejected``.

    Args:
        clean_sectors: Normalize sector names as in training. Otherwise a sector that differs in
            case or surrounding whitespace is treated as unseen and has no history.
    """
    forecaster = Forecaster.load(spark, model_path)
    input_df = read_batches(spark, input_path)
    validate_required_columns(input_df, [YEAR_MONTH, SECTOR])
    if clean_sectors:
        input_df = input_df.withColumn(SECTOR, normalize_sector(F.col(SECTOR)))

    rejected_df = summarize_batches(prepare_rows(input_df)).filter(~F.col("accepted"))
    write_json(rejected_df.select("batch_id", "reason"), f"{output_path}/rejected")

    # Temporarily rename input columns that would collide with those added during scoring.
    temp_names = {name: f"_sent_{name}" for name in ("month", LABEL)}
    scored_df = score_rows(input_df.withColumnsRenamed(temp_names), forecaster).drop(
        *temp_names, _FILE_POSITION_COLUMN
    )
    output_df = scored_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
    return write_parquet(output_df, f"{output_path}/scored")
