"""Pack training points into compact blocks, with a bin index per feature and a bit per subsample.

The input has one column per feature, followed by ``label``. Thresholds and subsamples match those
used by MLlib's trees for the same points and seed. As in MLlib, a bounded sample is used only to
choose the bin thresholds; all rows are then binned.
"""

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.ml.histograms import Block
from panelcast.shipping import ship_package

_MIN_SAMPLE_ROWS = 10_000
# Small enough for a block's working arrays to fit in the CPU cache.
_BLOCK_ROWS = 1 << 17


def find_thresholds(
    points: DataFrame, n_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return the thresholds that split each feature into approximately equal-frequency bins."""
    spark = points.sparkSession
    fraction = min(1.0, max(max_bins**2, _MIN_SAMPLE_ROWS) / n_rows)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = points._jdf.javaRDD().sample(False, fraction, sample_seed)
        points = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, points._jdf.schema()),
            spark,
        )
    sample = [values.to_numpy() for values in points.drop("label").toArrow().columns]
    return [
        _compute_feature_thresholds(values, fraction * n_rows, min(max_bins, n_rows))
        for values in sample
    ]


def _compute_feature_thresholds(
    sample: np.ndarray, expected_rows: float, n_bins: int
) -> np.ndarray:
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_rows - counts.sum()
    if n_zeros > 0.5:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    split_indices = []
    cum_counts = np.cumsum(counts).tolist()
    target_count = stride = expected_rows / n_bins
    for idx in range(len(midpoints)):
        if abs(cum_counts[idx] - target_count) < abs(
            cum_counts[idx + 1] - target_count
        ):
            split_indices.append(idx)
            target_count += stride
    return midpoints[split_indices]


def to_blocks(
    points: DataFrame,
    thresholds: Sequence[np.ndarray],
    subsamples: Sequence[tuple[int, float]],
) -> RDD:
    """Bin all points into an RDD of blocks. ``subsamples`` holds ``(seed, fraction)`` pairs."""
    ship_package(points.sparkSession)
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_batches = list(batches)
        for offset in range(0, sum(map(len, all_batches)), _BLOCK_ROWS):
            table = pa.Table.from_batches(all_batches).slice(offset, _BLOCK_ROWS)
            columns = [values.to_numpy() for values in table.columns]
            bins = np.array(list(map(np.searchsorted, thresholds, columns)), bin_dtype)
            labels, *subsample_masks = columns[len(thresholds) :]
            block = Block(
                bins, labels, np.array(list(map(np.packbits, subsample_masks)))
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    mask_cols = [
        (F.rand(seed + 1) < fraction).alias(f"drawn{i}")
        for i, (seed, fraction) in enumerate(subsamples)
    ]
    packed = points.select("*", *mask_cols).mapInArrow(pack_partition, "block binary")
    return packed.rdd.map(lambda row: pickle.loads(row.block))
