"""Read CSV files that are each large enough to load as a separate table.

For many small files, load them as rows with :func:`read_deliveries` instead.
"""

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import union_by_name
from panelcast.functions.headers import KEY_NAMES
from panelcast.functions.text import WHITE_SPACE
from panelcast.parallel import parallel_map
from panelcast.sources import files
from panelcast.sources.csv_records import UnreadableCsvError, read_records
from panelcast.sources.csv_text import (
    cast_to_inferred_type,
    field_at,
    inferred_type,
    token_to_null,
)
from panelcast.sources.tables import create_small_dataframe
from panelcast.workspace import new_scratch_path

log = logging.getLogger(__name__)

MAIN_FILE = "new_house_transactions.csv"

# Spark skips files with these prefixes as hidden, so they are read from a renamed copy.
_HIDDEN_PREFIXES = ("_", ".")


@dataclass(frozen=True)
class CsvFolder:
    """A folder's main table, its side tables by file stem in merge order, and any skip reasons."""

    main: DataFrame
    sides: dict[str, DataFrame]
    skipped: dict[str, str]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    text_columns: Collection[str] = (),
    place_column: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of part files, with a header row.

    Missing-value tokens become null. Without a schema, column names are trimmed and each type
    (bigint, double or string) is inferred from all of the column's values. Key columns and
    ``text_columns`` always stay strings, so a sector such as 007 keeps its leading zeros.

    Args:
        place_column: The name of an extra column to add as a sort key for the original file order.
    """
    records = read_records(spark, path)
    values = [
        field_at(F.col("fields"), F.lit(idx)) for idx in range(len(records.header))
    ]
    if schema is None:
        names = [name.strip(WHITE_SPACE) for name in records.header]
        string_columns = {name.lower() for name in text_columns}.union(
            *KEY_NAMES.values()
        )
        positions_to_infer = [
            idx for idx, name in enumerate(names) if name.lower() not in string_columns
        ]
        types = _infer_types(records.rows, positions_to_infer)
        columns = [
            cast_to_inferred_type(value, types.get(idx, "string"))
            for idx, value in enumerate(values)
        ]
    else:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        names = fields.names
        columns = [
            v.try_cast(field.dataType) for v, field in zip(values, fields, strict=True)
        ]
    if place_column:
        names, columns = [*names, place_column], [*columns, "place"]
    return records.rows.select(columns).toDF(*_deduplicate_column_names(names))


def _infer_types(records: DataFrame, positions: list[int]) -> dict[int, str]:
    cells = records.select(F.posexplode("fields")).filter(F.col("pos").isin(positions))
    inferred = (
        cells.groupBy("pos").agg(inferred_type(token_to_null(F.col("col")))).collect()
    )
    return dict.fromkeys(positions, "double") | dict(inferred)


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Suffix duplicate and empty names with their position. The last duplicate keeps its name."""
    lowercase_names = [name.lower() for name in names]
    return [
        (
            f"{name}_{idx + 1}"
            if not name or name.lower() in lowercase_names[idx + 1 :]
            else name
        )
        for idx, name in enumerate(names)
    ]


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    main_file: str = MAIN_FILE,
    exclude: Collection[str] = (),
) -> CsvFolder:
    """Read each ``*.csv`` directly in a folder as a table. Only the main file must be readable."""
    names = files.list_names(spark, folder)
    if main_file not in names:
        raise FileNotFoundError(f"{folder}/{main_file}")

    def read_or_skip(name: str) -> DataFrame | str:
        """Return the file as a DataFrame, or the reason it was skipped."""
        if name in exclude and name != main_file:
            return "excluded"
        path = f"{folder}/{name}"
        if name.startswith(_HIDDEN_PREFIXES):
            files.copy(
                spark, path, path := f"{new_scratch_path(spark, 'hidden')}/copy.csv"
            )
        try:
            return read_csv(spark, files.literal(path))
        except (UnreadableCsvError, AnalysisException) as error:
            if name == main_file:
                raise
            log.warning("skipping side table %s: %s", name, error)
            return "unreadable"

    side_files = [name for name in names if name.endswith(".csv") and name != main_file]
    main, *results = parallel_map(spark, read_or_skip, [main_file, *side_files])
    by_stem = {
        name.removesuffix(".csv"): result for name, result in zip(side_files, results)
    }
    skipped = {
        stem: result for stem, result in by_stem.items() if isinstance(result, str)
    }
    return CsvFolder(
        main, {s: table for s, table in by_stem.items() if s not in skipped}, skipped
    )


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under ``root`` as a row of ``file_id``, ``folder``, ``file_name`` and ``content``.

    Empty files are included. Hidden files (starting with an underscore or a dot) are included only
    if they are CSV files directly in a folder; the rest are treated as artifacts of other tools.
    """
    root = files.qualify_path(spark, root)
    loaded_files = _read_whole_files(spark, root)
    # Spark lists empty files, but returns no rows for them.
    depth = _strip_scheme(root).rstrip("/").count("/") + 1
    names = (
        _strip_scheme(unquote(uri)).split("/", depth)[-1]
        for uri in loaded_files.inputFiles()
    )
    listed_files = create_small_dataframe(
        spark, [(name, "") for name in names], "name string, content string"
    )
    tables = [
        loaded_files,
        listed_files.join(loaded_files.select("name"), "name", "left_anti"),
    ]

    if hidden_paths := files.glob_files(
        spark, f"{files.literal(root)}/[^_.]*/[_.]*.csv"
    ):
        staging_dir = new_scratch_path(spark, "hidden")

        def stage_hidden_file(path: str) -> None:
            folder, name = path.split("/")[-2:]
            files.copy(spark, path, f"{staging_dir}/{folder}/copy{name}")

        parallel_map(spark, stage_hidden_file, hidden_paths)
        original_name = F.regexp_replace("name", "/copy", "/")
        tables.append(
            _read_whole_files(spark, staging_dir).withColumn("name", original_name)
        )

    path_parts = F.split("name", "/", 2)
    nested_files = union_by_name(tables).filter(F.col("name").contains("/"))
    return nested_files.select(
        F.xxhash64("name").alias("file_id"),
        F.get(path_parts, 0).alias("folder"),
        F.get(path_parts, 1).alias("file_name"),
        "content",
    )


def _read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(files.literal(root)).select(
        F.substr("path", F.lit(len(root) + 2)).alias("name"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def _strip_scheme(path: str) -> str:
    return re.sub(r"\A[^:/]+:(//[^/]*)?", "", path)
