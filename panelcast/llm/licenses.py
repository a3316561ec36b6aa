"""Detect license names and notices by n-gram diagonal voting, using only Spark SQL.

Each word n-gram of a document is hashed and joined to the matching template n-grams. Each match
votes for a diagonal: the word offset in the document at which the template would start. An inserted
or deleted word shifts the rest of a notice to an adjacent diagonal, so nearby diagonals are merged.
Each candidate span is then verified by its word-level edit distance to the template.

Document text is read once and never shuffled; only the matches are shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelcast.columns import with_columns_evaluated_once
from panelcast.llm.documents import row_key, text_or_empty
from panelcast.llm.license_templates import TEMPLATES, Template
from panelcast.llm.words import split_words, extract_words
from panelcast.operators.skew import build_lookup_table
from panelcast.partitioning import repartition_if_small
from panelcast.workspace import materialize

DEFAULT_GRAM_WORDS = 4
DEFAULT_MAX_DRIFT = 6
# Caps the broadcast template table (one row per word) and lets each word map to one character.
MAX_TEMPLATE_WORDS = 50_000
_FIRST_LETTER = 0x100


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = DEFAULT_GRAM_WORDS,
    max_drift: int = DEFAULT_MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified ``spans``, in text order, for each row.

    Each span has ``first_word`` and ``end_word`` (zero-based, end-exclusive), the ``template``
    index, the template's ``label``, and a ``similarity`` of at most 1. N-grams have ``gram_words``
    words, or the template's length if that is shorter. Diagonals up to ``max_drift`` words apart
    are merged, except for exact-match templates, which produce one span per occurrence.

    Null, empty or wordless text yields zero words and no spans. Rows with null or duplicate ids
    are scanned independently.
    """
    spark = documents.sparkSession
    words = [
        [word.decode() for word in split_words(t.text.encode())] for t in templates
    ]
    if (
        gram_words < 1
        or not words
        or not all(words)
        or sum(map(len, words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need from one word each to {MAX_TEMPLATE_WORDS} in all"
        )

    texts = repartition_if_small(documents.select("doc_id", "text"))
    matches = materialize(_match_grams(texts, words, gram_words), "license-matches")
    metadata = F.broadcast(_build_template_metadata(spark, templates, words, max_drift))
    diagonals = _count_diagonal_votes(matches.filter("template IS NOT NULL"))
    candidates = _merge_adjacent_diagonals(
        diagonals.join(metadata.select("template", "drift"), "template")
    )
    spans = _verify_candidates(candidates.join(metadata, "template"))

    spans_by_key = build_lookup_table(
        spans, ["key"], F.array_sort(F.collect_list("span")).alias("spans")
    )
    all_documents = (
        matches.filter("position < 0")
        .select("key", "n_words")
        .join(spans_by_key, "key", "left")
    )
    return all_documents.select(
        "key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _match_grams(
    texts: DataFrame, template_words: list[list[str]], gram_words: int
) -> DataFrame:
    """Return all n-gram matches, plus one sentinel row per document at position -1.

    A single join covers all n-gram sizes: the join key hashes a prefix as long as the shortest
    n-gram, and the full n-gram is compared after the join.
    """
    gram_sizes = [min(gram_words, len(words)) for words in template_words]
    grams = [
        (template_index, start, words[start : start + size])
        for template_index, (words, size) in enumerate(zip(template_words, gram_sizes))
        for start in range(len(words) - size + 1)
    ]
    grams = _create_literal_df(
        texts.sparkSession, grams, "template int, first int, gram array<string>"
    )
    grams = grams.withColumn(
        "hash", F.xxhash64(*(F.get("gram", i) for i in range(min(gram_sizes))))
    )

    # Prepend an empty word, which never matches, to produce each document's sentinel row.
    padded = F.concat(F.array(F.lit("")), extract_words(text_or_empty()))
    tokenized = with_columns_evaluated_once(texts, key=row_key(), words=padded)
    word_cols = [f"word{i}" for i in range(max(gram_sizes))]
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(word_cols)
    ]
    document_grams = (
        tokenized.select(
            "key", (F.size("words") - 1).cast("bigint").alias("n_words"), *shifted
        )
        .select("key", "n_words", F.posexplode(F.arrays_zip(*word_cols)))
        .select("key", "n_words", (F.col("pos") - 1).alias("position"), "col.*")
        .withColumn("hash", F.xxhash64(*word_cols[: min(gram_sizes)]))
    )
    is_full_match = F.slice(F.array(*word_cols), 1, F.size("gram")) == F.col("gram")
    return (
        document_grams.join(F.broadcast(grams), "hash", "left")
        .filter((F.col("position") < 0) | (F.col("gram").isNotNull() & is_full_match))
        .select("key", "n_words", "position", "template", "first", "gram")
    )


def _count_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Collect the matches on each diagonal. A diagonal has at most one per template word."""
    diagonal = (F.col("position") - F.col("first")).alias("diagonal")
    votes = F.collect_set(F.struct("position", "gram")).alias("votes")
    return matches.groupBy("key", "template", diagonal).agg(votes)


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "drift"
    )
    banded = diagonals.withColumn("band", F.count_if(starts_new_band).over(window))
    votes = F.array_sort(F.flatten(F.collect_list("votes"))).alias("votes")
    return banded.groupBy("key", "template", "band").agg(votes)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the spans whose edit-distance similarity meets their template's threshold.

    Each template word is encoded as one character so that Spark's ``levenshtein`` counts word
    edits. A span is reconstructed from its votes; words not covered by a vote count as mismatches.
    """
    gram_size = F.size(F.col("votes")[0]["gram"])
    prefiltered = candidates.filter(
        F.size("votes") * gram_size >= F.col("min_similarity") * F.length("spelling")
    )

    def encode_word(word: Column) -> Column:
        return F.element_at("letters", word)

    def encode_vote(vote: Column, index: Column) -> Column:
        """Encode a vote's words up to the next vote, padding any gap with placeholders."""
        chars = F.array_join(F.transform(vote.gram, encode_word), "")
        distance_to_next = F.get("votes", index + 1)["position"] - vote.position
        return F.rpad(chars, F.coalesce(distance_to_next, F.length(chars)), F.lit("?"))

    encoded = with_columns_evaluated_once(
        prefiltered, found=F.array_join(F.transform("votes", encode_vote), "")
    )
    max_length = F.greatest(F.length("found"), F.length("spelling"))
    scored = with_columns_evaluated_once(
        encoded, similarity=1 - F.levenshtein("found", "spelling") / max_length
    )
    first_word = F.col("votes")[0]["position"].cast("bigint")
    span = F.struct(
        first_word.alias("first_word"),
        (first_word + F.length("found")).alias("end_word"),
        "template",
        "label",
        "similarity",
    )
    return scored.filter("similarity >= min_similarity").select(
        "key", span.alias("span")
    )


def _build_template_metadata(
    spark: SparkSession,
    templates: Sequence[Template],
    template_words: list[list[str]],
    max_drift: int,
) -> DataFrame:
    rows = []
    for index, (template, words) in enumerate(zip(templates, template_words)):
        word_to_char = {
            word: chr(_FIRST_LETTER + i) for i, word in enumerate(dict.fromkeys(words))
        }
        drift = max_drift if template.min_similarity < 1 else 0
        encoded = "".join(word_to_char[word] for word in words)
        rows.append(
            (
                index,
                template.label,
                template.min_similarity,
                drift,
                word_to_char,
                encoded,
            )
        )
    schema = (
        "template int, label string, min_similarity double, drift int, "
        "letters map<string, string>, spelling string"
    )
    return _create_literal_df(spark, rows, schema)


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a single JSON literal in the query plan, expanded in the JVM."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
