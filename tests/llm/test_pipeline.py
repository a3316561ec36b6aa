import pytest

import corpus_pipeline
from panelcast.sources.tables import read_table, create_small_dataframe
from panelcast.workspace import materialize
from tests.llm.corpus import create_documents_df, prose
from tests.support import assert_same_rows

# Synthetic corpus with rows for each filter stage to drop.
TOXIC_ROWS = [
    (n, f"{prose(n, 40)} vile toad {prose(5000 + n, 20)}") for n in range(0, 200, 5)
]
CLEAN_ROWS = [(n, prose(n, 60)) for n in range(200) if n % 5] + [
    (300, None),
    (None, prose(301, 3000)),
]
DUPLICATE_ROWS = [(400, prose(1, 60)), (2, prose(2, 60)), (401, "")]
NEAR_DUPLICATE_ROWS = [(500, prose(3, 61)), (501, prose(4, 60).upper())]
CONTAMINATED_ROWS = [(600, f"{prose(600, 50)} {prose(601, 10)}")]


def write_input_tables(spark, input_dir, rows) -> str:
    labels = [(n, int(n % 5 == 0)) for n in range(170)]
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_dataframe(
            spark, [(1, prose(601, 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    dropped_by_stage = [
        TOXIC_ROWS,
        DUPLICATE_ROWS,
        NEAR_DUPLICATE_ROWS,
        CONTAMINATED_ROWS,
    ]
    input_dir = write_input_tables(spark, tmp_path, sum(dropped_by_stage, CLEAN_ROWS))
    docs_df = input_df = read_table(spark, input_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for stage_num, (name, stage) in enumerate(filters, 1):
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text"),
            sum(dropped_by_stage[stage_num:], CLEAN_ROWS),
        )
    first_pieces_df = pack(spark, docs_df, input_dir).filter("piece = 0")
    assert_same_rows(first_pieces_df.select("doc_id"), [row[:1] for row in CLEAN_ROWS])


@pytest.mark.parametrize(("rows", "pieces"), [([], 0), ([(None, None)] * 3, 1)])
def test_pipeline_handles_empty_and_all_null_input(spark, tmp_path, rows, pieces):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, rows)).count()
        == pieces
    )
