from pyspark.sql import functions as F

from panelcast.llm.tasks import map_batches


def test_map_batches_limits_batch_size_without_truncating_text(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield {"bytes": [sum(map(len, batch["text"].to_pylist()))]}

    texts_df = spark.range(0, 200, 1, 1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes = [
        size
        for (size,) in map_batches(
            texts_df, measure_batch_sizes, "bytes bigint"
        ).collect()
    ]
    assert sum(sizes) == 20_000_000 and max(sizes) < 5_000_000
