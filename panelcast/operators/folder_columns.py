"""Resolve the column names of each delivered folder's table using only the file headers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import union_by_name
from panelcast.functions.headers import GRAINS, KEY_NAMES
from panelcast.operators.skew import build_lookup_table
from panelcast.workspace import checkpoint

PANEL_KEYS = ("month", "sector", "year")
# Data types of the panel keys and target, and of the keys that a side file can add as columns.
_PANEL_TYPES = ["date", "string", "int", "double"]
_KEY_TYPES = {"year": "bigint", "city": "string"}


def grain_has(key: str) -> Column:
    """Return whether ``key`` is one of the join keys of the row's grain."""
    return F.col("grain").isin([grain for grain, keys in GRAINS.items() if key in keys])


def assign_column_names(folders_df: DataFrame, side_files_df: DataFrame) -> DataFrame:
    """Assign a unique name to each column of each folder's table.

    Args:
        folders_df: The valid folders with their ``target_column``.
        side_files_df: The side files in those folders that have a grain.

    Returns:
        One row per column, with ``folder``, the sort key ``place``, the final ``name``, the
        source ``file_id`` and index ``at`` (if any), the ``is_bridged`` flag, and the ``type``
        if it does not depend on the column's values.
    """
    panel_columns_df = folders_df.select(
        "folder",
        F.posexplode(F.array(*map(F.lit, PANEL_KEYS), "target_column")).alias(
            "at", "name"
        ),
    ).withColumn("type", F.get(F.lit(_PANEL_TYPES), "at"))

    def map_key_column(func: Callable[[str], Column]) -> Column:
        """Apply ``func`` to the key that the column holds; return null for non-key columns."""
        matches_key = {key: F.col("key_at")[key] == F.col("at") for key in KEY_NAMES}
        return F.coalesce(*(F.when(matches_key[key], func(key)) for key in KEY_NAMES))

    name = F.coalesce(map_key_column(F.lit), "delivered").alias("name")
    key_type = map_key_column(lambda key: F.lit(_KEY_TYPES.get(key))).alias("type")
    side_columns_df = (
        side_files_df.select("*", F.posexplode("header").alias("at", "delivered"))
        .filter(~map_key_column(grain_has).eqNullSafe(True))
        .select("folder", "file_name", "file_id", "stem", "at", name, key_type)
    )

    # Insert the bridge table's city column before each city-grain file, unless the name is taken.
    bridge_columns_df = (
        side_files_df.filter(grain_has("city"))
        .select("folder", "file_name")
        .withColumns(
            {"at": F.lit(-1), "name": F.lit("city"), "type": F.lit(_KEY_TYPES["city"])}
        )
    )
    # Nulls sort first, so panel columns lead and a bridge column precedes its file's columns.
    sort_key = F.struct("file_name", "file_id", "at")
    candidates_df = union_by_name(
        [panel_columns_df, side_columns_df, bridge_columns_df]
    )
    return _resolve_name_collisions(
        candidates_df.withColumns({"place": sort_key, "is_bridged": F.col("at") < 0})
    )


def _resolve_name_collisions(columns_df: DataFrame) -> DataFrame:
    """Resolve case-insensitive name collisions by appending the file stem to all but the first.

    A suffixed name can also collide, so this repeats until no name changes (usually two passes).
    """
    name = F.col("name")
    collision_keys = ["folder", "folded"]
    is_duplicate = F.col("place") != F.col("holder")
    # A file may repeat a name many times; its n-th duplicate gets n suffixes in a single pass.
    collision_window = Window.partitionBy(*collision_keys, "file_id").orderBy("at")
    suffix = F.repeat(
        F.concat(F.lit("_"), "stem"),
        F.count_if(is_duplicate).over(collision_window).cast("int"),
    )
    while True:
        lowercased_df = columns_df.withColumn("folded", F.lower(name))
        first_occurrences_df = build_lookup_table(
            lowercased_df, collision_keys, F.min("place").alias("holder")
        )
        columns_df = checkpoint(
            lowercased_df.join(first_occurrences_df, collision_keys)
            .filter(~(is_duplicate & F.col("is_bridged")))
            .withColumn(
                "name", F.when(is_duplicate, F.concat(name, suffix)).otherwise(name)
            )
            .withColumn("renamed", is_duplicate)
            .drop("folded", "holder")
        )
        if columns_df.filter("renamed").count() == 0:
            return columns_df.select(
                "folder", "place", "name", "type", "file_id", "at", "is_bridged"
            )


def build_folder_schemas(
    columns_df: DataFrame, inferred_types_df: DataFrame
) -> DataFrame:
    """Return each folder's ordered ``columns`` and ``types``, falling back to inferred types."""
    source_types_df = inferred_types_df.select(
        "file_id", (F.col("column_no") - 1).alias("at"), "inferred_type"
    )
    field = F.struct("place", "name", F.coalesce("type", "inferred_type").alias("type"))
    sorted_fields = F.sort_array(F.collect_list(field))
    by_folder = columns_df.join(source_types_df, ["file_id", "at"], "left").groupBy(
        "folder"
    )
    return by_folder.agg(
        sorted_fields["name"].alias("columns"), sorted_fields["type"].alias("types")
    )
