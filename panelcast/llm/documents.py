"""Column expressions and row filters for the documents table."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import with_columns_evaluated_once
from panelcast.partitioning import repartition_if_small
from panelcast.workspace import materialize

# Row keys are fixed-size, so this limit caps the broadcast at about 64 MB.
MAX_BROADCAST_KEYS = 500_000


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def row_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    Keys are deterministic across retries and sort by id, nulls last. Rows with the same id and text
    share a key.
    """
    is_null_id = F.col("doc_id").isNull()
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(
        is_null_id.alias("no_id"), doc_id(), text_hash.alias("text_hash")
    ).alias("key")


def parallel_filter(documents: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive condition, repartitioning small inputs to use all cores."""
    temp_col = _temp_column_name()
    return (
        with_columns_evaluated_once(
            repartition_if_small(documents), **{temp_col: condition}
        )
        .filter(temp_col)
        .drop(temp_col)
    )


def filter_by_keys(
    documents: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose row key is in ``keys.key``, or exclude them if ``how`` is "left_anti".

    Triggers a count of the keys. Small key sets are broadcast to avoid shuffling the text; larger
    ones use a shuffle join.
    """
    join_key = _temp_column_name()
    keys_df = keys.select(F.col("key").alias(join_key))
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return documents.join(keys_df, row_key() == F.col(join_key), how)


def keep_selected_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``documents`` for each selected key.

    ``decisions`` has one row per ``key``, with its row count in ``rows`` and a ``chosen`` flag that
    indicates whether to keep it.
    """
    affected_keys = decisions.filter("NOT chosen OR rows > 1").select("key", "chosen")
    affected_keys = materialize(affected_keys, "decisions")
    unaffected_df = filter_by_keys(documents, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("chosen")
    if duplicate_keys.isEmpty():
        return unaffected_df
    key_col = _temp_column_name()
    deduped_df = (
        filter_by_keys(documents, duplicate_keys)
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
    )
    return unaffected_df.union(deduped_df.drop(key_col))


def _temp_column_name() -> str:
    return f"key_{uuid.uuid4().hex}"
