"""Build the training tables for all delivered folders at once.

Each folder has its own schema, so side values are stored in a map from column name to string.
Side files with the same grain are combined first, so the panels need only one join per grain
regardless of the number of folders and files. All joins use the folder *and* a key, so a large
folder is distributed across the cluster like any other table. Heavily skewed join keys in side
files are salted.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import union_by_name
from panelcast.functions.headers import GRAINS, KEY_NAMES
from panelcast.operators import deliveries, skew
from panelcast.operators.folder_columns import (
    PANEL_KEYS,
    grain_has,
    build_folder_schemas,
    assign_column_names,
)
from panelcast.operators.ordering import add_group_row_numbers
from panelcast.operators.panel import densify
from panelcast.operators.pieces import GroupOrdering
from panelcast.parallel import run_concurrently
from panelcast.sources.csv_files import MAIN_FILE
from panelcast.sources.csv_text import explode_records, field_at
from panelcast.workspace import checkpoint, materialize

# Join fine grains first to avoid shuffling the values that coarse grains repeat on every row.
# Join on city last, since any other file may supply the city column.
_JOIN_ORDER = (
    "month_sector",
    "year_sector",
    "sector",
    "bridge",
    "month",
    "year",
    "city",
)


@dataclass(frozen=True)
class FolderTables:
    """The result of :func:`merge_folders`.

    Attributes:
        rows: ``folder``, ``month``, ``sector``, ``year``, ``target`` and the non-null
            ``side_values`` of every row of every table.
        folders: Each ``folder`` with its ``status`` and, if ok, its ``columns`` and ``types``.
        problems: Each skipped file and failed folder with its ``reason``.
    """

    rows: DataFrame
    folders: DataFrame
    problems: DataFrame


def merge_folders(
    files_df: DataFrame,
    main_file: str = MAIN_FILE,
    exclude: Collection[str] = (),
    month_format: str | None = None,
    shard_rows: int = skew.DEFAULT_SHARD_ROWS,
) -> FolderTables:
    """Densify each folder's main file and join its side files, independently of other folders.

    Args:
        month_format: The strftime format of months in side files; auto-detected by default.
        shard_rows: The number of side rows per task for a single join key.
    """
    decoded_df = materialize(
        deliveries.decode_csv_files(files_df, main_file, exclude), "decoded-files"
    )
    metadata_df = deliveries.describe_files(decoded_df)
    folders_df = checkpoint(deliveries.resolve_main_file_columns(metadata_df))
    grains_df = deliveries.infer_side_grains(metadata_df)

    valid_folders_df = folders_df.filter(F.col("status") == "ok")
    side_files_df = checkpoint(
        grains_df.dropna(subset="grain").join(valid_folders_df, "folder", "left_semi")
    )
    file_ordering = GroupOrdering(("folder", "grain"), "file_name", ("file_id",))
    panels_df, columns_df, ranked_files_df, types_df = run_concurrently(
        files_df.sparkSession,
        lambda: _build_dense_panels(decoded_df),
        lambda: assign_column_names(valid_folders_df, side_files_df),
        lambda: add_group_row_numbers(side_files_df, file_ordering, "rank"),
        lambda: materialize(
            deliveries.infer_column_types(decoded_df.filter("role = 'side'")), "types"
        ),
    )
    records_df = _extract_side_records(
        decoded_df, _plan_side_joins(ranked_files_df, columns_df), month_format
    )
    side_df = materialize(records_df, "side-records")
    combined_df = _combine_side_files(side_df, shard_rows)
    side_tables = {
        grain: combined_df.filter(F.col("grain") == grain) for grain in GRAINS
    }
    side_tables["bridge"] = _build_bridge_table(side_df, columns_df)

    for name in _JOIN_ORDER:
        if name == "city":
            panels_df = panels_df.withColumn("city", F.col("side_values")["city"])
        panels_df = _join_side_values(
            panels_df, side_tables[name], GRAINS.get(name, ["sector"]), shard_rows
        )
    return FolderTables(
        panels_df.select("folder", *PANEL_KEYS, "target", "side_values"),
        folders_df.select("folder", "status").join(
            build_folder_schemas(columns_df, types_df), "folder", "left"
        ),
        _list_problems(metadata_df, grains_df, folders_df),
    )


def build_folder_panels(decoded_df: DataFrame) -> DataFrame:
    """Build each valid folder's modelling panel, taking the maximum amount per month and sector."""
    grouped_reports = deliveries.extract_main_reports(decoded_df).groupBy(
        "folder", "month", "sector"
    )
    deduplicated_df = materialize(
        grouped_reports.agg(F.max("amount").alias("amount")), "folder-reports"
    )
    return densify(deduplicated_df, within=["folder"]).drop("year")


def _plan_side_joins(ranked_files_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return each side file's grain, zero-based ``rank`` in that grain, and ``added`` columns."""
    by_file = columns_df.dropna(subset="file_id").groupBy("file_id")
    added_columns_df = by_file.agg(
        F.collect_list(F.struct("at", "name")).alias("added")
    )
    files_df = ranked_files_df.select(
        "file_id", "grain", (F.col("rank") - 1).alias("rank")
    )
    return files_df.join(added_columns_df, "file_id", "left")


def _build_bridge_table(side_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Build a sector-grain side table of distinct sector-city pairs for folders that need it."""
    bridged_records_df = side_df.join(
        columns_df.filter("is_bridged"), "folder", "left_semi"
    )
    pairs_df = bridged_records_df.select("folder", "sector", "city").dropna().distinct()
    values = F.create_map(F.lit("city"), "city")
    return pairs_df.withColumns({"values": values, "origin": F.xxhash64("city")})


def _extract_side_records(
    decoded_df: DataFrame, join_plan_df: DataFrame, month_format: str | None
) -> DataFrame:
    """Extract each side record's normalized keys and a map of its other non-null values.

    The map is keyed by final column name. ``origin`` distinguishes records with the same join
    key and is used for salting.
    """

    def build_map_entry(source: Column) -> Column:
        # Only year needs normalizing: month and sector are always in the grain, and city is as is.
        value = F.when(
            source["at"] == F.col("key_at.year"), F.col("year").cast("string")
        )
        return F.struct(
            source["name"], value.otherwise(field_at(F.col("fields"), source["at"]))
        )

    values = F.map_filter(
        F.map_from_entries(F.transform("added", build_map_entry)),
        lambda _, value: value.isNotNull(),
    )
    return (
        explode_records(decoded_df.join(join_plan_df, "file_id"))
        .select("*", *deliveries.build_record_key_columns(month_format))
        .withColumn("origin", F.xxhash64("file_id", "record_no"))
        .select("folder", "grain", "rank", *KEY_NAMES, "origin", values.alias("values"))
    )


def _combine_side_files(side_df: DataFrame, shard_rows: int) -> DataFrame:
    """Combine side files into one table per folder and grain.

    Left-joining two files on the same key is equivalent to left-joining their full outer join.
    Files are joined pairwise, so each iteration halves the file count.
    """
    max_rank = side_df.agg(F.max("rank")).first()[0] or 0
    grain_key = F.struct(*(F.when(grain_has(k), F.col(k)).alias(k) for k in KEY_NAMES))
    for name in KEY_NAMES:
        side_df = side_df.filter(F.col(name).isNotNull() | ~grain_has(name))
    side_df = side_df.select(
        "folder", "grain", grain_key.alias("key"), "rank", "origin", "values"
    )

    join_keys = ["folder", "grain", "key", "rank"]
    for _ in range(max_rank.bit_length()):
        even_df, odd_df = (
            side_df.filter(F.col("rank") % 2 == parity)
            .withColumn("rank", F.shiftright("rank", 1))
            .withColumnsRenamed({"values": name, "origin": f"{name}_origin"})
            for parity, name in enumerate(("even", "odd"))
        )
        joined_df = skew.salted_full_join(
            even_df, odd_df, join_keys, shard_rows
        ).withColumns(
            {
                "values": _concat_maps("even", "odd"),
                "origin": F.xxhash64("even_origin", "odd_origin"),
            }
        )
        side_df = materialize(
            joined_df.select(*join_keys, "origin", "values"), "side-records"
        )
    return side_df.select("folder", "grain", "key.*", "origin", "values")


def _build_dense_panels(decoded_df: DataFrame) -> DataFrame:
    """Build each valid folder's dense panel, with ``side_values`` initialized to null."""
    reports_df = materialize(
        deliveries.extract_main_reports(decoded_df), "folder-reports"
    )
    panels_df = densify(reports_df, within=["folder"]).withColumnRenamed(
        "amount", "target"
    )
    return panels_df.withColumn("side_values", F.lit(None).cast("map<string, string>"))


def _join_side_values(
    panels_df: DataFrame, side_df: DataFrame, keys: Sequence[str], shard_rows: int
) -> DataFrame:
    join_keys = ["folder", *keys]
    joined_df = skew.salted_left_join(
        panels_df, side_df.select(*join_keys, "origin", "values"), join_keys, shard_rows
    )
    merged_df = joined_df.withColumn(
        "side_values", _concat_maps("side_values", "values")
    )
    return merged_df.drop("origin", "values")


def _concat_maps(*map_columns: str) -> Column:
    return F.map_concat(*(F.coalesce(name, F.create_map()) for name in map_columns))


def _list_problems(
    metadata_df: DataFrame, grains_df: DataFrame, folders_df: DataFrame
) -> DataFrame:
    role, status = F.col("role"), F.col("status")
    reason_dfs = [
        metadata_df.withColumn("reason", F.when(~role.isin("main", "side"), role)),
        grains_df.withColumn("reason", F.col("skip_reason")),
        folders_df.withColumns(
            {"reason": F.when(status != "ok", status), "file_name": F.lit(None)}
        ),
    ]
    combined_df = union_by_name(
        df.select("folder", "file_name", "reason") for df in reason_dfs
    )
    return combined_df.filter(F.col("reason").isNotNull())
