"""Predefined jobs over the corpus tables in a data directory, each taking (spark, data_dir).

The input tables are ``documents``, ``pages``, ``benchmark`` and ``labels``. Jobs that write files
also accept an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    licenses,
    packing,
    pseudonyms,
    token_store,
    toxicity,
    warc,
)
from panelcast.llm.html.extraction import extract_text
from panelcast.llm.license_templates import BASE_PHRASES
from panelcast.llm.tokens import Encoder
from panelcast.sources.tables import read_table
from panelcast.workspace import new_scratch_path

SECRET_CONFIG_KEY = "spark.panelcast.pseudonyms.secret"
_DEMO_SECRET = "public secret for trial runs"


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back a summary of each document."""
    output = output or new_scratch_path(spark, "tokens")
    encoder = _load_encoder(tokenizer_dir, "byte_bpe_50k.json", end_id=0)
    token_store.write_tokens(read_table(spark, data_dir, "documents"), output, encoder)
    return _with_checksum(token_store.read_tokens(spark, output))


def web_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read back the metadata of each record."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output)
    return warc.read_archives(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and select one per group to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.find_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the placement of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in all documents with format-preserving pseudonyms.

    The secret is read from the session's ``spark.panelcast.pseudonyms.secret``. If it is unset, the
    job warns and falls back to a public secret, which lets anyone reverse the pseudonyms.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, _DEMO_SECRET)
    if secret == _DEMO_SECRET:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set: pseudonyms protect nothing", stacklevel=2
        )
    texts = pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), secret)
    return texts.select(
        "doc_id",
        "text",
        F.size("spans").cast("bigint").alias("n_replaced"),
        _join_sorted_distinct(F.col("spans.kind")).alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a classifier trained with a 20% holdout."""
    model = toxicity_model(spark, data_dir)
    scores = toxicity.score_documents(read_table(spark, data_dir, "documents"), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, locating the three most common names."""
    matches = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.template < len(BASE_PHRASES))
    return matches.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), train_labels)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, returning each piece's token id checksum and placement."""
    encoder = _load_encoder(tokenizer_dir, "word_bpe_49k.json", end_id=1)
    return packing.assign_to_sequences(
        _with_checksum(packing.split_into_pieces(documents, encoder))
    )


def _load_encoder(tokenizer_dir: str | None, filename: str, end_id: int) -> Encoder:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Encoder(os.path.join(directory, filename), end_id)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")
