"""Write pages to sharded WARC archives that are byte-for-byte reproducible.

The output is independent of input partitioning and cluster size: record order, shard boundaries
and record ids are all derived from the pages. Payloads are shuffled once. Revisits are identified
from digests alone and go through the same sort as marker rows placed just before their pages,
which avoids a join that would shuffle the payloads again.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import union_by_name
from panelcast.llm import shards, warc_format
from panelcast.llm.tasks import (
    SLICE_BYTES,
    records_to_columns,
    map_batches,
    make_text_udf,
)
from panelcast.llm.warc_format import Capture
from panelcast.operators.skew import build_lookup_table
from panelcast.partitioning import repartition_if_small
from panelcast.sources.files import qualify_path
from panelcast.workspace import materialize

DEFAULT_FILE_BYTES = 1 << 30
DEFAULT_MIN_REVISIT_BYTES = 1000
DEFAULT_DATE = "1970-01-01T00:00:00Z"

# Each task writes one shard of about 4 GB of pages. Shards shrink if there would be fewer than 64,
# and grow once MAX_SHARDS is reached, which bounds the sort key sample used to pick boundaries.
MAX_SHARDS = 32_768
_SHARD_BYTES = 4 << 30
_FEW_SHARDS, _SMALL_SHARD_BYTES = 64, 1 << 20
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500

_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary, "
    "file string, offset bigint"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    max_file_bytes: int = DEFAULT_FILE_BYTES,
    min_revisit_bytes: int = DEFAULT_MIN_REVISIT_BYTES,
    date: str = DEFAULT_DATE,
) -> dict:
    """Write one WARC record per row, sorted by ``page_id``, and return the manifest.

    Files roll over before their compressed size would exceed ``max_file_bytes``; an oversized
    record gets its own file. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id becomes a response record and the others become revisit records. ``date``
    is the capture time of every record.

    Null HTML becomes an empty payload, and a missing URL becomes ``about:blank``. Null ids sort
    first. Duplicate rows each get a unique record id, and only the first can be the target of a
    revisit. Empty input produces a manifest with no files.
    """
    spark = pages.sparkSession
    folder = shards.prepare_output_folder(spark, folder)
    pages = pages.select("page_id", "url", "html")
    page_index = _with_sort_key(repartition_if_small(pages)).select(
        "key",
        "page_id",
        "url",
        F.length("payload").alias("size"),
        F.sha2("payload", 256).alias("digest"),
    )
    page_index = materialize(page_index, "page-index")
    boundaries_bc = spark.sparkContext.broadcast(_compute_shard_boundaries(page_index))

    def assign_shards(keys: list[str]) -> np.ndarray:
        return np.searchsorted(boundaries_bc.value, np.array(keys, "S"), side="right")

    def write_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
            records = _serialize_records(shard_rows, date)
            yield records_to_columns(
                list(_write_shard(folder, shard_id, records, max_file_bytes, date))
            )

    sorted_rows = (
        union_by_name(
            [
                _with_sort_key(pages),
                _find_revisit_originals(page_index, min_revisit_bytes),
            ]
        )
        .withColumn("shard", make_text_udf(spark, assign_shards, "int")("key"))
        .repartitionById(len(boundaries_bc.value) + 1, "shard")
        .sortWithinPartitions("key", F.col("original").isNull())
    )
    entries = map_batches(
        sorted_rows, write_partition, f"{shards.FILE_FIELDS}, records bigint"
    )
    return shards.commit_manifest(entries, folder, date=date)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's page records with their ``file`` and ``offset``, verifying their digests.

    A revisit has a null ``payload`` but reports the size and SHA-1 of the one it ``refers_to``.
    """
    folder = qualify_path(spark, folder)

    def read_file(entry):
        records, batch_bytes = [], 0
        with shards.open_file(folder, entry["name"]) as archive:
            if archive.size() != entry["bytes"]:
                raise ValueError(
                    f"{entry['name']} does not have the size in the manifest"
                )
            for record in warc_format.read_pages(archive):
                if batch_bytes >= SLICE_BYTES:
                    yield records_to_columns(records)
                    records, batch_bytes = [], 0
                records.append(record | {"file": entry["name"]})
                batch_bytes += _HEADER_BYTES + len(record["payload"] or b"")
        yield records_to_columns(records)

    return shards.map_files(
        spark, shards.list_manifest_files(spark, folder), read_file, _RECORDS_SCHEMA
    )


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add a ``key`` that sorts by id, then by content hash to avoid skew from duplicate ids."""
    typed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    unsigned_id = F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))
    id_prefix = F.coalesce(_hex(unsigned_id), F.lit("-"))
    return typed_pages.withColumn(
        "key", F.concat(id_prefix, _hex(F.xxhash64("url", "payload")))
    )


def _hex(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")


def _compute_shard_boundaries(page_index: DataFrame) -> np.ndarray:
    """Return the boundary keys that split the pages into ranges of roughly equal byte size.

    Spark's built-in range partitioning samples differently on each run. This samples keys
    deterministically by hash, with probability proportional to page size.
    """
    record_bytes = F.col("size") + _HEADER_BYTES
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 1
    target_shards = max(
        -(-total_bytes // _SHARD_BYTES),
        min(_FEW_SHARDS, -(-total_bytes // _SMALL_SHARD_BYTES)),
    )
    probability = record_bytes * (
        min(target_shards, MAX_SHARDS) * _SAMPLES_PER_SHARD / total_bytes
    )
    sample = (
        page_index.filter(F.xxhash64("key") / 2.0**64 + 0.5 < probability)
        .select("key")
        .distinct()
    )
    keys = np.sort(np.array(sample.toArrow()["key"].to_pylist(), "S"))
    return keys[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD].copy()


def _find_revisit_originals(page_index: DataFrame, min_bytes: int) -> DataFrame:
    """Map each key with a large, duplicated payload to the ``original`` page that stores it."""
    large_pages = page_index.filter(F.col("size") >= min_bytes)
    original = F.max(F.struct("key", "page_id", "url")).alias("original")
    digest_lookup = build_lookup_table(
        large_pages, ["digest"], original, F.count("*").alias("copies")
    )
    return large_pages.join(digest_lookup.filter("copies > 1"), "digest").select(
        "key", "original"
    )


def _serialize_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield a compressed record per page. Rows must be sorted by key, revisit markers first."""
    for key, group in groupby(rows, itemgetter("key")):
        original, occurrences = None, count()
        for row in group:
            if marker := row["original"]:
                original = Capture(
                    _record_id(marker["key"], 0), marker["page_id"], marker["url"], date
                )
                continue
            capture = Capture(
                _record_id(key, next(occurrences)), row["page_id"], row["url"], date
            )
            refers_to = None if original == capture else original
            yield warc_format.build_page_record(capture, row["payload"], refers_to)


def _write_shard(
    folder: str, shard_id: int, records: Iterator[bytes], max_file_bytes: int, date: str
) -> Iterator[dict]:
    file_indices = count()
    record = next(records, None)
    while record is not None:
        writer = shards.AtomicFileWriter(
            folder, f"pages-{shard_id:05d}-{next(file_indices):05d}.warc.gz"
        )
        writer.write(
            warc_format.build_warcinfo_record(
                _record_id(writer.name, record), writer.name, date
            )
        )
        n_records = 0
        while record is not None and (
            not n_records or writer.size + len(record) <= max_file_bytes
        ):
            writer.write(record)
            record = next(records, None)
            n_records = n_records + 1
        yield writer.commit() | {"records": n_records}


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"
