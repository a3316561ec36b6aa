"""Exact deduplication using deterministic block ids, in pure Spark SQL.

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id
(the ``name`` column). Adjacent ids are paired and the pairs get ids in the same way, until each text
is reduced to one id. Two texts end with the same id at the same level if and only if they are equal:
hashes are used for bucketing blocks, never for comparing them. Text is shuffled once, and each
subsequent level has half as many rows, each holding a pair of integers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import union_by_name, with_columns_evaluated_once
from panelcast.llm.documents import keep_selected_rows, row_key, text_or_empty
from panelcast.operators.skew import build_lookup_table
from panelcast.partitioning import repartition_if_small
from panelcast.workspace import materialize

DEFAULT_BLOCK_CHARS = 2048
IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"

# A hot value must make up at least 1 / MAX_COMMON_VALUES of the sample, which caps their number.
# Hot values get their ids from a broadcast lookup table; all other values are sorted and ranked.
MAX_COMMON_VALUES = 4096
_SAMPLE_FRACTION = 0.02
_HOT_VALUE_THRESHOLD = 5
_SEED = 1


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), IGNORED_CHARACTERS, text
    )


def find_exact_duplicates(
    documents: DataFrame, block_chars: int = DEFAULT_BLOCK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group.
    The row with the longest text is kept, with ties broken by smallest id, nulls last. Identical
    rows all count towards the group size, but at most one of them is ``kept``. The digest is
    computed on the normalised text and is not used for comparison.
    """
    digest = F.sha2(remove_whitespace(text_or_empty()), 256)
    return _select_canonical_rows(documents, block_chars, text_sha256=digest).select(
        "key.doc_id",
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_chars: int = DEFAULT_BLOCK_CHARS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    is_canonical = (F.col("key") == F.col("winner.key")).alias("chosen")
    by_key = _select_canonical_rows(documents, block_chars).groupBy("key", is_canonical)
    return keep_selected_rows(documents, by_key.agg(F.count("*").alias("rows")))


def assign_text_ids(
    documents: DataFrame, block_chars: int = DEFAULT_BLOCK_CHARS
) -> DataFrame:
    """Map each row ``key`` to an ``identity`` (level, name) that identifies its normalised text."""
    if block_chars < 1:
        raise ValueError("block_chars must be positive")
    texts = documents.select("doc_id", "text")
    values = _split_into_blocks(repartition_if_small(texts), block_chars)
    sample = _split_into_blocks(texts.sample(_SAMPLE_FRACTION, _SEED), block_chars)
    level_dfs = []
    while True:
        pairs = materialize(
            _pair_adjacent_ids(_assign_value_ids(values, sample)), "block-names"
        )
        text_id = F.struct(
            F.lit(len(level_dfs)).alias("level"), F.col("value.left").alias("name")
        )
        level_dfs.append(
            pairs.filter("finished").select("key", text_id.alias("identity"))
        )
        values = pairs.filter("NOT finished")
        if values.isEmpty():
            return union_by_name(level_dfs)
        sample = values.sample(_SAMPLE_FRACTION, _SEED)


def _split_into_blocks(documents: DataFrame, block_chars: int) -> DataFrame:
    """Explode each text into blocks with a ``value``, ``position`` and the text's ``last`` position.

    Every text yields at least one block, even if it is empty.
    """
    block_pattern = F.lit(rf"(?s).{{1,{block_chars}}}|\A\z")
    blocks = F.regexp_extract_all(remove_whitespace(text_or_empty()), block_pattern, 0)
    blocks_df = with_columns_evaluated_once(documents, key=row_key(), blocks=blocks)
    last_position = (F.size("blocks") - 1).alias("last")
    return blocks_df.select("key", last_position, "blocks").select(
        "key", "last", F.posexplode("blocks").alias("position", "value")
    )


def _assign_value_ids(values: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each distinct ``value`` with a unique id in the ``name`` column.

    Values are hashed into 2**32 buckets, and the id combines the bucket with the rank within it.
    To avoid skew, hot values get negative ids up front, have their content dropped before the
    shuffle, and are salted evenly across buckets.
    """
    joined_df = values.join(F.broadcast(_find_hot_values(sample)), "value", "left")
    is_hot = F.col("name").isNotNull()
    salt = F.xxhash64("key", "position", F.spark_partition_id())
    bucket_hash = F.when(is_hot, salt).otherwise(F.xxhash64("value"))
    bucketed_df = joined_df.withColumns(
        {
            "bucket": F.shiftrightunsigned(bucket_hash, 32),
            "value": F.when(~is_hot, F.col("value")),
        }
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = F.coalesce("name", F.shiftleft("bucket", 31) + rank)
    return bucketed_df.select("key", "last", "position", value_id.alias("name"))


def _find_hot_values(sample: DataFrame) -> DataFrame:
    """Return hot values and their ids. Tasks filter locally, so only hot values are collected."""
    counts_df = sample.groupBy("value").count()
    min_count = counts_df.agg(F.sum("count") / MAX_COMMON_VALUES).scalar()
    hot_df = counts_df.filter(
        F.col("count") >= F.greatest(min_count, F.lit(_HOT_VALUE_THRESHOLD))
    )
    sorted_df = hot_df.agg(F.array_sort(F.collect_list("value")).alias("values"))
    ranked_df = sorted_df.select(F.posexplode("values").alias("rank", "value"))
    return ranked_df.select("value", (-1 - F.col("rank")).cast("bigint").alias("name"))


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's values. Texts with one id are marked ``finished``."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    return ids_df.groupBy(
        "key",
        (F.col("last") == 0).alias("finished"),
        F.shiftright("last", 1).alias("last"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))


def _select_canonical_rows(
    documents: DataFrame, block_chars: int, **extra_cols: Column
) -> DataFrame:
    """Annotate each row with its duplicate group's size and canonical row (``winner``).

    A materialized ``serial`` id distinguishes otherwise identical rows.
    """
    metadata_df = repartition_if_small(documents.select("doc_id", "text")).select(
        row_key(),
        F.length(text_or_empty()).alias("chars"),
        *(expr.alias(name) for name, expr in extra_cols.items()),
    )
    joined_df = metadata_df.join(assign_text_ids(documents, block_chars), "key")
    members = materialize(
        joined_df.withColumn("serial", F.monotonically_increasing_id()), "identities"
    )
    groups = build_lookup_table(
        members,
        ["identity"],
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("chars"), "key", "serial")).alias("winner"),
    )
    return members.join(groups, "identity")
