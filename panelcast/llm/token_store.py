"""Read and write a tokenized corpus as a folder of bit-packed files, sorted by document id."""

import json
from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import shards
from panelcast.llm.arrays import iter_chunks, lengths_to_offsets
from panelcast.llm.bit_packing import (
    DEFAULT_BLOCK_IDS,
    TokenFile,
    TokenFileWriter,
    required_bit_width,
)
from panelcast.llm.documents import doc_id, text_bytes
from panelcast.llm.tasks import records_to_columns, map_batches, split_text_batches
from panelcast.llm.tokens import ENCODE_BYTES, Encoder, to_binary_ids
from panelcast.sources.files import qualify_path

DEFAULT_FILE_TOKENS = 1 << 28
_READ_TOKENS = 1 << 19


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    tokens_per_file: int = DEFAULT_FILE_TOKENS,
    tokens_per_block: int = DEFAULT_BLOCK_IDS,
) -> dict:
    """Tokenize all documents, write them to a new folder and return its manifest.

    Texts are range-partitioned and sorted once, and each task encodes and bit-packs its partition
    as a stream. Files roll over once they reach ``tokens_per_file``; no document spans two files.

    A null or empty text is encoded as just the end token. Null document ids sort last, ties are
    broken by a hash of the text, and duplicate rows are preserved. Empty input produces a
    manifest with no files.
    """
    spark = documents.sparkSession
    folder = shards.prepare_output_folder(spark, folder)
    bit_width = required_bit_width(encoder.max_id)
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def write_partition(batches):
        partition_id = TaskContext.get().partitionId()
        file_names = (
            f"tokens-{partition_id:07d}-{file_index:05d}.bits" for file_index in count()
        )
        writer = None
        for batch in split_text_batches(batches, min(ENCODE_BYTES, tokens_per_file)):
            if writer is None:
                writer = TokenFileWriter(
                    shards.AtomicFileWriter(folder, next(file_names)),
                    bit_width,
                    tokens_per_block,
                )
            ids, offsets = encoder_bc.value.encode(batch["text"].to_pylist())
            writer.append(batch["doc_id"], ids, np.diff(offsets))
            if writer.n_tokens >= tokens_per_file:
                yield records_to_columns([writer.commit()])
                writer = None
        if writer is not None:
            yield records_to_columns([writer.commit()])

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = documents.select(doc_id(), text_bytes())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    entries = map_batches(
        sorted_texts,
        write_partition,
        f"{shards.FILE_FIELDS}, documents bigint, tokens bigint",
    )
    return shards.commit_manifest(
        entries, folder, bits=bit_width, end_id=encoder.end_id
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is a binary column of little-endian
    unsigned 32-bit integers, including the end token.
    """
    folder = qualify_path(spark, folder)

    def read_file(entry):
        with shards.open_file(folder, entry["name"]) as source:
            token_file = TokenFile(source)
            for chunk in iter_chunks(np.diff(token_file.offsets), _READ_TOKENS):
                offsets = token_file.offsets[chunk.start : chunk.stop + 1]
                yield {
                    "doc_id": token_file.doc_ids[chunk],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_ids(
                        token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }

    entries = _with_start_offsets(shards.list_manifest_files(spark, folder))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.map_files(spark, entries, read_file, schema)


def read_span(folder: str, start: int, stop: int) -> np.ndarray:
    """Read the token ids at offsets ``[start, stop)`` for a data loader, clipped to the corpus."""
    with shards.open_file(folder, shards.MANIFEST) as source:
        entries = _with_start_offsets(json.loads(source.read())["files"])
    chunks = [np.empty(0, np.uint32)]
    for entry in entries:
        local_start = max(start - entry["start"], 0)
        local_stop = min(stop - entry["start"], entry["tokens"])
        if local_start < local_stop:
            with shards.open_file(folder, entry["name"]) as source:
                chunks.append(TokenFile(source).ids(local_start, local_stop))
    return np.concatenate(chunks)


def _with_start_offsets(entries: list[dict]) -> list[dict]:
    starts = lengths_to_offsets([entry["tokens"] for entry in entries]).tolist()
    return [entry | {"start": start} for entry, start in zip(entries, starts)]
