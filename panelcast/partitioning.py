"""Repartitioning helpers that increase parallelism for small but compute-heavy inputs."""

from pyspark.sql import DataFrame

_BYTES_PER_CORE = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_small(df: DataFrame) -> bool:
    """Return whether Spark would use fewer tasks for ``df`` than the cluster has cores."""
    return estimate_size_bytes(df) < _get_default_parallelism(df) * _BYTES_PER_CORE


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores, by ``keys`` if given.

    Spark sizes tasks by input bytes, so a few megabytes go to a single task even if they are
    about to be decoded or exploded. A large DataFrame has enough tasks and is returned unchanged.
    """
    return df.repartition(_get_default_parallelism(df), *keys) if _is_small(df) else df


def repartition_for_write(df: DataFrame, key: str) -> DataFrame:
    """Repartition for a partitioned write: one task for a small key, several for a large one."""
    return (
        df.repartition(_get_default_parallelism(df), key)
        if _is_small(df)
        else df.hint("rebalance", key)
    )
