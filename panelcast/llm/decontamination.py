"""Benchmark decontamination using an Aho-Corasick automaton.

The automaton indexes every word n-gram in the benchmark. Each document is tokenized into words and
scanned once within its partition, without a shuffle. Matches are then mapped back to character
offsets in the original text.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import union_by_name
from panelcast.functions.text import column
from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.documents import parallel_filter, row_key, text_bytes, filter_by_keys
from panelcast.llm.tasks import make_text_udf
from panelcast.llm.words import split_words, word_bounds
from panelcast.operators.skew import build_lookup_table
from panelcast.partitioning import repartition_if_small
from panelcast.workspace import materialize

DEFAULT_WINDOW = 10
# Bytes of benchmark text broadcast per automaton. In each task, the automaton uses on the order of
# 100x that much memory. Larger benchmarks are sharded, one scan per shard, with the same result.
DEFAULT_AUTOMATON_TEXT_BYTES = 1 << 20

_SPANS = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_SCHEMA = (
    f"struct<n_words: bigint, items: array<string>, spans: {_SPANS}>"
)


class WindowMatcher:
    """Matches text against benchmark n-grams. The automaton is built once per executor process."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        self._items, self._window = items, window

    def scan(self, text: bytes) -> dict:
        words = split_words(text)
        matches = (
            list(self._automaton.iter(_join_words(words)))
            if len(self._automaton)
            else []
        )
        if not matches:
            return {"n_words": len(words), "items": [], "spans": []}

        # A match ends on the space after its last word.
        space_offsets = lengths_to_offsets([len(word) + 1 for word in words])
        end_words = np.searchsorted(
            space_offsets, [position for position, _ in matches]
        )
        first_words = end_words - [ngram_size for _, (ngram_size, _) in matches]
        start_counts = np.bincount(first_words, minlength=len(space_offsets))
        end_counts = np.bincount(end_words, minlength=len(space_offsets))
        bounds = np.flatnonzero(
            np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
        )
        matched_ids = set().union(*{item_ids for _, (_, item_ids) in matches}) - {None}
        spans = _to_char_spans(text, bounds[::2], bounds[1::2])
        return {"n_words": len(words), "items": sorted(matched_ids), "spans": spans}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        ngram_index: dict[str, set] = {}
        for item_id, text in self._items:
            words = split_words(text)
            size = min(self._window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                ngram_index.setdefault(
                    _join_words(words[start : start + size]), set()
                ).add(item_id)
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in ngram_index.items():
            automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids)))
        automaton.make_automaton()
        return automaton


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = DEFAULT_WINDOW,
    automaton_text_bytes: int = DEFAULT_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``spans`` for each input row.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and an
    answer. Each field is split into n-grams of ``window`` words; shorter fields are matched whole.
    ``n_hit`` counts the document's words covered by any matching n-gram. ``spans`` holds contiguous
    matched words as zero-based, end-exclusive word and character offsets into the original text.
    ``items`` holds the ids of the matched benchmark items, as sorted strings.

    In both inputs, null, empty or wordless text counts as zero words. Items with a null id still
    match but are not listed, and duplicate items are listed once. An empty benchmark matches nothing.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    scans = _build_scan_columns(benchmark, fields, window, automaton_text_bytes)
    result_df, *other_dfs = (
        texts.select(row_key(), scan.alias("found")).select("key", "found.*")
        for scan in scans
    )
    if other_dfs:
        result_df = _merge_scan_results(result_df, other_dfs)
    hit_count = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return result_df.select(
        "key.doc_id", "n_words", hit_count.alias("n_hit"), "items", "spans"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = DEFAULT_WINDOW,
    automaton_text_bytes: int = DEFAULT_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, preserving all columns."""
    first_scan, *other_scans = _build_scan_columns(
        benchmark, fields, window, automaton_text_bytes
    )
    clean_df = documents
    for scan in other_scans:
        matched_keys = (
            documents.filter(F.size(scan["spans"]) > 0).select(row_key()).distinct()
        )
        clean_df = filter_by_keys(
            clean_df, materialize(matched_keys, "contaminated"), "left_anti"
        )
    return parallel_filter(clean_df, F.size(first_scan["spans"]) == 0)


def _build_scan_columns(
    benchmark: DataFrame, fields: Sequence[str], window: int, automaton_text_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark shard that scans the document text for matches."""
    if window < 1:
        raise ValueError("window must be positive")
    spark = benchmark.sparkSession
    texts = F.array(*(column(field).cast("string").cast("binary") for field in fields))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(texts).alias("text")
    )
    items = items.filter(F.length("text") > 0).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_shards = -(-total_bytes // automaton_text_bytes)
    for shard in range(n_shards):
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        matcher = WindowMatcher(
            [(item_id, bytes(text)) for item_id, text in rows], window
        )
        broadcast_matcher = spark.sparkContext.broadcast(matcher)

        def scan(texts: list[bytes], broadcast_matcher=broadcast_matcher) -> list[dict]:
            return [broadcast_matcher.value.scan(text) for text in texts]

        yield make_text_udf(spark, scan, _CONTAMINATION_SCHEMA)(text_bytes())


def _merge_scan_results(result_df: DataFrame, other_dfs: list[DataFrame]) -> DataFrame:
    """Merge in matches from the other benchmark shards. Only ids and spans are shuffled."""
    matches = (
        materialize(df.filter("size(spans) > 0").distinct(), "contaminated")
        for df in other_dfs
    )
    lookup_df = build_lookup_table(
        union_by_name(matches),
        ["key"],
        F.flatten(F.collect_list("items")).alias("more_items"),
        F.flatten(F.collect_list("spans")).alias("more_spans"),
    )

    def union_arrays(name: str) -> Column:
        return F.array_sort(F.coalesce(F.array_union(name, f"more_{name}"), name))

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended = last_span.withField(
            "end_word", F.greatest(last_span.end_word, span.end_word)
        )
        extended = extended.withField("end", F.greatest(last_span.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span.first_word <= last_span.end_word
        return F.when(can_merge, merged).otherwise(F.array_append(acc, span))

    spans = F.aggregate(union_arrays("spans"), F.array().cast(_SPANS), merge_span)
    return result_df.join(lookup_df, "key", "left").withColumns(
        {"items": union_arrays("items"), "spans": spans}
    )


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Each byte becomes one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _to_char_spans(
    text: bytes, first_words: np.ndarray, end_words: np.ndarray
) -> list[tuple]:
    """Return each word span together with its character offsets in the original text."""
    starts, ends = word_bounds(text)
    char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    char_offsets = np.searchsorted(
        char_starts, [starts[first_words], ends[end_words - 1]]
    )
    return list(zip(first_words.tolist(), end_words.tolist(), *char_offsets.tolist()))
