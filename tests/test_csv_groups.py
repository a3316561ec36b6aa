"""Tests for reading and writing many small CSV tables under a single path."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelcast.sources import mounted_groups
from panelcast.sources.csv_groups import read_csv_groups, write_csv_groups
from panelcast.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, tasks_by_stage

EDGE_CASE_NAMES = [
    "007",
    "a/b",
    "a=b%41",
    "_hidden",
    ".",
    "..",
    " é [x]*",
    "two\nlines",
]
SPECIAL_CHARS_TEXT = ' é,"quoted"\r\nnext '


def write(spark, names, path):
    groups_df = create_small_dataframe(spark, list(zip(names)), "name string")
    headers_df = groups_df.withColumn("header", F.array(F.lit("text"), "name"))
    fields = F.array(F.lit(SPECIAL_CHARS_TEXT), "name")
    records_df = groups_df.withColumns(
        {"fields": fields, "unit": F.lit(0), "place": F.lit(0)}
    )
    write_csv_groups(headers_df, records_df, "name", ["place"], str(path))


def read(spark, path, group_filter=None):
    records_df = read_csv_groups(spark, str(path), "name", group_filter)
    return records_df.select("name", F.col("header")[1], F.col("fields")[0]).collect()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_write_overwrites_existing_groups_and_handles_special_names(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(mounted_groups, "is_mounted", lambda *_: is_mounted)
    path = tmp_path / "two words"
    for names in (["old"], [], EDGE_CASE_NAMES):
        write(spark, names, path)
        assert_same_rows(
            read(spark, path), [(name, name, SPECIAL_CHARS_TEXT) for name in names]
        )
    partition_values_df = spark.read.text(str(path), wholetext=True).select("name")
    assert_same_rows(partition_values_df, list(zip(EDGE_CASE_NAMES)))


def test_small_groups_are_batched_into_few_read_tasks(spark, tmp_path):
    names = [f"office {i}" for i in range(500)]
    write(spark, names, tmp_path)
    with tasks_by_stage(spark) as task_counts:
        assert len(read(spark, tmp_path)) == len(names)
    assert max(task_counts) <= spark.sparkContext.defaultParallelism


def test_missing_file_raises_only_when_its_group_is_read(spark, tmp_path):
    write(spark, ["kept", "lost"], tmp_path)
    next((tmp_path / "name=lost").glob("*/part-*")).unlink()
    assert len(read(spark, tmp_path, F.col("name") == "kept")) == 1
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read(spark, tmp_path)
