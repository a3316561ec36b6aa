"""Read the records of a CSV file of any size in parallel, even if it has multiline fields.

Spark's built-in reader processes such a file in one task and does not expose a record's field count.
This module reads it as lines and parses them with the rules in :mod:`panelcast.sources.csv_text`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.columns import with_columns_evaluated_once
from panelcast.sources.csv_text import has_balanced_quotes, split_fields
from panelcast.workspace import materialize

_SPLIT_KEYS = ["file", "split"]


class UnreadableCsvError(ValueError):
    """The file has no header, an unclosed quote, or a record longer than the header."""


@dataclass(frozen=True)
class CsvRecords:
    """A CSV header and its records, each with ``fields`` and a file-order sort key, ``place``."""

    header: list[str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read a file, or a folder of same-header part files, and materialize it in shared storage."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("text"),
    )
    records = materialize(_parse_lines(lines), "csv-lines")
    file_stats = _collect_file_stats(records)
    if any(stats.leaves_quotes_open for stats in file_stats):
        records = materialize(
            _parse_lines(_merge_multiline_records(records, path)), "csv-records"
        )
        file_stats = _collect_file_stats(records)

    headers = {tuple(stats.first.fields) for stats in file_stats}
    if len(headers) != 1:
        raise UnreadableCsvError(
            f"{path} has {'different headers' if headers else 'no header'}"
        )
    [header] = headers
    if any(stats.width > len(header) for stats in file_stats):
        raise UnreadableCsvError(f"{path} has records longer than its header")
    is_header = F.col("number").isin([stats.first.number for stats in file_stats])
    rows = records.filter(F.col("fields").isNotNull() & ~is_header)
    sort_key = F.struct(*_SPLIT_KEYS, "number").alias("place")
    return CsvRecords(list(header), rows.select(sort_key, "fields"))


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``fields`` (null if empty) and flag an unclosed quote in ``opens``.

    The raw text is kept only where it cannot be reconstructed from the fields.
    """
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return with_columns_evaluated_once(lines, record=record).select(
        *_SPLIT_KEYS,
        "number",
        F.when(F.col("record") != "", split_fields(F.col("record"))).alias("fields"),
        (text.contains('"') & ~has_balanced_quotes(text)).alias("opens"),
        F.when(text.contains('"'), text).alias("quoted_text"),
        F.when(text.endswith("\r"), "\r").alias("ending"),
    )


def _collect_file_stats(records: DataFrame) -> list:
    """Collect one row of stats per file, so no more rows than Spark's own file listing."""
    by_file = records.filter(F.col("fields").isNotNull()).groupBy("file")
    return by_file.agg(
        F.min(F.struct("split", "number", "fields")).alias("first"),
        F.max(F.array_size("fields")).alias("width"),
        F.bool_or("opens").alias("leaves_quotes_open"),
    ).collect()


def _merge_multiline_records(lines: DataFrame, path: str) -> DataFrame:
    """Merge the lines of each multiline record into one row.

    Whether a line ends inside quotes depends only on whether it began inside them, so each line is
    evaluated for both initial states. The state is propagated within each file split, then across
    splits.
    """
    quoted_text = F.col("quoted_text")
    unquoted_text = F.concat_ws("", F.array_join("fields", ","), "ending")
    stays_open = quoted_text.isNull() | ~has_balanced_quotes(
        F.concat(F.lit('"'), quoted_text)
    )
    lines = lines.withColumns(
        {"text": F.coalesce(quoted_text, unquoted_text), "stays_open": stays_open}
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("number")
    file_window = Window.partitionBy("file").orderBy("split")

    # For both initial states of a split (outside and inside quotes), find where each line's record
    # starts, if it starts within the split.
    line_states = _propagate_quote_state(lines, split_window)
    for state_column, starts_in_quotes in (("opens", False), ("stays_open", True)):
        is_continuation = F.lag(state_column, 1, starts_in_quotes).over(split_window)
        line_states = line_states.withColumn(
            "start", F.when(~is_continuation, F.struct("split", "number"))
        )
        line_states = line_states.withColumn(
            f"start_{state_column}", F.last("start", True).over(split_window)
        )

    end_state = F.max_by(
        F.struct("opens", "stays_open", "start_opens", "start_stays_open"), "number"
    )
    last_lines = (
        line_states.groupBy(_SPLIT_KEYS)
        .agg(end_state.alias("end"))
        .select(*_SPLIT_KEYS, "end.*")
    )
    splits = _propagate_quote_state(last_lines, file_window)
    start = F.when(F.col("inside"), F.col("start_stays_open")).otherwise(
        F.col("start_opens")
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn(
        "inside", F.lag("opens", 1, False).over(file_window)
    ).select(
        *_SPLIT_KEYS,
        "inside",
        F.last(start, True).over(preceding_window).alias("earlier_start"),
        (F.col("opens") & F.lead("split").over(file_window).isNull()).alias("cut_off"),
    )
    splits = materialize(splits, "csv-splits")
    if not splits.filter("cut_off").isEmpty():
        raise UnreadableCsvError(f"{path} has a quote that is never closed")

    text = F.array_join(
        F.array_sort(F.collect_list(F.struct("number", "text")))["text"], "\n"
    )
    record_start = F.coalesce(start, "earlier_start").alias("at")
    records = line_states.join(splits, _SPLIT_KEYS).groupBy("file", record_start)
    return records.agg(text.alias("text")).select("file", "at.*", "text")


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``opens`` and ``stays_open`` from per-row flags to cumulative state over the window.

    A row where both flags agree resets the state, regardless of earlier rows. From the last reset
    onward, every row that opens a quote toggles the state.
    """
    opens = F.col("opens")
    with_toggle_count = df.withColumn("_flips", F.count_if(opens).over(window))
    count_at_reset = F.when(
        opens == F.col("stays_open"), F.col("_flips") - opens.cast("int")
    )
    with_last_reset = with_toggle_count.withColumn(
        "_since", F.last(count_at_reset, True).over(window)
    )
    return with_last_reset.withColumns(
        {
            state_column: (
                F.col("_flips") - F.coalesce("_since", F.lit(-starts_in_quotes))
            )
            % 2
            == 1
            for starts_in_quotes, state_column in enumerate(("opens", "stays_open"))
        }
    )
