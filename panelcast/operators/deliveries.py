"""Parse and profile delivered folders of CSV files, stored as a DataFrame with one row per file.

The input has ``file_id``, ``folder``, ``file_name`` and ``content``. Each file is decoded in the
task that reads it; only the derived results are shuffled.
"""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import with_columns_evaluated_once
from panelcast.functions.dates import (
    MONTH_FORMATS,
    detect_month,
    matches_month_format,
    normalize_year,
    parse_month,
)
from panelcast.functions.headers import (
    GRAINS,
    KEY_NAMES,
    find_column_index,
    target_position,
)
from panelcast.functions.numbers import coerce_target
from panelcast.functions.text import normalize_sector, strip
from panelcast.operators.ordering import add_group_row_numbers
from panelcast.operators.pieces import GroupOrdering
from panelcast.operators.skew import build_lookup_table
from panelcast.partitioning import repartition_if_small
from panelcast.sources.csv_files import MAIN_FILE
from panelcast.sources.csv_text import (
    decode_csv,
    explode_records,
    field_at,
    inferred_type,
)
from panelcast.workspace import checkpoint


def decode_csv_files(
    files_df: DataFrame, main_file: str = MAIN_FILE, exclude: Collection[str] = ()
) -> DataFrame:
    """Decode the top-level CSV files in each folder.

    Replaces ``content`` with the trimmed ``header`` and the ``records``, both null if the file
    is unreadable. Adds ``n_records``, ``key_at`` (the index of each key column) and the file's
    ``role``: ignored, excluded, unreadable, main or side.
    """
    file_name = F.col("file_name")
    header = F.col("header")
    is_csv = file_name.endswith(".csv") & ~file_name.contains("/")
    role = (
        F.when(~is_csv, "ignored")
        .when(file_name.isin(*exclude), "excluded")
        .when(header.isNull(), "unreadable")
        .when(file_name == main_file, "main")
        .otherwise("side")
    )
    decoded_df = decode_csv(
        repartition_if_small(files_df, "file_id"), F.when(is_csv, F.col("content"))
    ).drop("content")
    trimmed_df = decoded_df.withColumn("header", F.transform(header, strip))
    key_indices = F.struct(
        *(
            find_column_index(header, aliases).alias(key)
            for key, aliases in KEY_NAMES.items()
        )
    )
    n_records = F.array_size("records").cast("bigint")
    return with_columns_evaluated_once(
        trimmed_df, role=role, key_at=key_indices, n_records=n_records
    )


def _filter_readable(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("header").isNotNull())


def cells(decoded_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per record and column; ``keep_empty`` includes header-only files."""
    records_df = explode_records(_filter_readable(decoded_df), keep_empty)
    return records_df.select(
        "*", F.posexplode("header").alias("at", "column_name")
    ).select(
        "file_id",
        "record_no",
        (F.col("at") + 1).alias("column_no"),
        "column_name",
        field_at(F.col("fields"), F.col("at")).alias("value"),
    )


def infer_column_types(decoded_df: DataFrame) -> DataFrame:
    """Infer the type of each column in every readable file from all of its values."""
    return (
        cells(decoded_df, keep_empty=True)
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            inferred_type(F.col("value")).alias("inferred_type"),
            F.count("value").alias("n_values"),
            (F.count("record_no") - F.count("value")).alias("n_nulls"),
        )
    )


def build_record_key_columns(month_format: str | None = None) -> list[Column]:
    """Build the normalized month, year, sector and city columns for an exploded record."""
    raw_keys = {
        key: field_at(F.col("fields"), F.col("key_at")[key]) for key in KEY_NAMES
    }
    month = (
        parse_month(raw_keys["month"], month_format)
        if month_format
        else detect_month(raw_keys["month"])
    )
    return [
        month.alias("month"),
        normalize_year(raw_keys["year"]).alias("year"),
        normalize_sector(raw_keys["sector"]).alias("sector"),
        raw_keys["city"].alias("city"),
    ]


def extract_canonical_keys(decoded_df: DataFrame) -> DataFrame:
    """Return the four normalized keys for every record."""
    return explode_records(decoded_df).select(
        "file_id", "record_no", *build_record_key_columns()
    )


def infer_month_formats(decoded_df: DataFrame) -> DataFrame:
    """For each file with a month column, find the first known format that matches all values."""
    month_index = F.col("key_at")["month"]
    raw_month = field_at(F.col("fields"), month_index)
    values_df = explode_records(
        decoded_df.filter(month_index.isNotNull()), keep_empty=True
    ).select(
        "file_id",
        strip(raw_month).alias("text"),
        detect_month(raw_month).alias("month"),
    )
    # Formats are mutually exclusive, so all values match one format if they share a label.
    text = F.col("text")
    labels = [
        F.when(matches_month_format(text, fmt), label)
        for label, fmt in MONTH_FORMATS.items()
    ]
    label = F.when(F.col("month").isNotNull(), F.coalesce(*labels))
    n_values = F.count("text")
    is_uniform = (F.count("label") == n_values) & (F.min("label") == F.max("label"))
    inferred_format = F.when(is_uniform, F.min("label")).when(n_values > 0, "other")
    return (
        values_df.withColumn("label", label)
        .groupBy("file_id")
        .agg(
            inferred_format.alias("month_format"),
            n_values.alias("n_values"),
            (n_values - F.count("month")).alias("n_unreadable"),
        )
    )


def resolve_main_file_columns(decoded_df: DataFrame) -> DataFrame:
    """Resolve each main file's month, sector and target columns, with a status per folder."""
    header = F.col("header")
    key_indices = F.col("key_at")
    resolved_columns = F.struct(
        "file_id",
        F.get(header, key_indices["month"]).alias("month_column"),
        F.get(header, key_indices["sector"]).alias("sector_column"),
        F.get(header, target_position(header)).alias("target_column"),
    )
    main_columns = F.min(F.when(F.col("role") == "main", resolved_columns)).alias(
        "main"
    )
    status = (
        F.when(F.col("main").isNull(), "no_main")
        .when(F.col("main.month_column").isNull(), "no_month")
        .when(F.col("main.sector_column").isNull(), "no_sector")
        .when(F.col("main.target_column").isNull(), "no_target")
        .otherwise("ok")
    )
    return (
        decoded_df.groupBy("folder")
        .agg(main_columns)
        .select("folder", status.alias("status"), "main.*")
    )


def extract_main_reports(decoded_df: DataFrame) -> DataFrame:
    """Extract ``folder``, ``month``, ``sector`` and ``amount`` from the main files.

    Files missing a month, sector or target column are skipped.
    """
    main_files_df = decoded_df.filter(F.col("role") == "main")
    resolved_df = with_columns_evaluated_once(
        main_files_df, target_at=target_position(F.col("header"))
    )
    valid_df = resolved_df.dropna(subset=["key_at.month", "key_at.sector", "target_at"])
    amount = coerce_target(field_at(F.col("fields"), F.col("target_at"))).alias(
        "amount"
    )
    return (
        explode_records(valid_df)
        .select("folder", *build_record_key_columns(), amount)
        .drop("year", "city")
    )


def describe_files(decoded_df: DataFrame) -> DataFrame:
    """Return file metadata without records, including the stem and size of main and side files."""
    is_table = F.col("role").isin("main", "side")
    file_name = F.col("file_name")
    metadata_df = decoded_df.withColumns(
        {
            "stem": F.when(
                is_table, F.left(file_name, F.length(file_name) - len(".csv"))
            ),
            "n_columns": F.when(is_table, F.array_size("header")),
            "n_records": F.when(is_table, F.col("n_records")),
        }
    )
    return checkpoint(metadata_df.drop("records"))


def build_file_catalogue(decoded_df: DataFrame) -> DataFrame:
    """Extend :func:`describe_files` with each side file's ``merge_order`` within its folder."""
    file_ordering = GroupOrdering(("folder", "role"), "file_name", ("file_id",))
    numbered_df = add_group_row_numbers(
        describe_files(decoded_df), file_ordering, "merge_order"
    )
    merge_order = F.when(F.col("role") == "side", F.col("merge_order").cast("int"))
    return numbered_df.withColumn("merge_order", merge_order)


def infer_side_grains(metadata_df: DataFrame) -> DataFrame:
    """Return side file metadata with either the inferred ``grain`` or a ``skip_reason``."""

    def has_keys(*keys: str) -> Column:
        return reduce(and_, (F.col("key_at")[key].isNotNull() for key in keys))

    side_files_df = metadata_df.filter(F.col("role") == "side").withColumns(
        {
            "grain": F.coalesce(
                *(F.when(has_keys(*keys), name) for name, keys in GRAINS.items())
            ),
            "feeds_bridge": has_keys("sector", "city"),
        }
    )
    bridge_flags_df = build_lookup_table(
        side_files_df, ["folder"], F.bool_or("feeds_bridge").alias("has_bridge")
    )
    grain = F.col("grain")
    skip_reason = F.when(grain.isNull(), "no_key").when(
        (grain == "city") & ~F.col("has_bridge"), "no_bridge"
    )
    return (
        side_files_df.join(bridge_flags_df, "folder")
        .withColumns(
            {"grain": F.when(skip_reason.isNull(), grain), "skip_reason": skip_reason}
        )
        .drop("has_bridge")
    )
