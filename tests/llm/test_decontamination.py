import pytest

from panelcast.llm import jobs, jobs_sql
from panelcast.llm.decontamination import drop_contaminated, find_contamination
from panelcast.sources.tables import create_small_dataframe
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose, words
from tests.support import assert_matches_sql, assert_same_rows, get_query_plan

BENCHMARK_ITEMS = [
    (1, prose(1, 30)),
    (1, prose(1, 30)),
    (10, prose(1, 12)),
    (2, f"{prose(1, 30)[-70:]} {prose(2, 12)}"),
    (3, "Short ÉTÉ answer"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    f"é😀 {prose(1, 30).upper().replace(' ', ', ')} {prose(2, 12)} end",
    f"{prose(1, 9)} break {prose(1, 10)}x",
    "short ÉTÉ answer; short été answer; shortÉTÉ answer; SHORT-ÉTÉ-ANSWER nameless item",
    f"{prose(7, 30_000)} {prose(1, 10)}",
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def compute_expected_overlap(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, passage in (
        (item_id, words(passage))
        for item_id, passage in BENCHMARK_ITEMS
        if words(passage)
    ):
        size = min(10, len(passage))
        ngrams = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize("automaton_text_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_with_one_or_more_automata(
    spark, automaton_text_bytes
):
    rows = [*enumerate(TEXTS), (2, TEXTS[2]), (None, TEXTS[0]), *make_edge_case_rows()]
    docs_df = create_documents_df(spark, rows)
    expected = [compute_expected_overlap(*row) for row in rows]
    actual = find_contamination(
        docs_df, benchmark(spark), automaton_text_bytes=automaton_text_bytes
    )
    actual = actual.collect()
    assert_same_rows([row[:4] for row in actual], expected)

    spans_by_doc = {
        row.doc_id: [(span.start, span.end) for span in row.spans] for row in actual
    }
    assert spans_by_doc[0] == [(3, len(TEXTS[0]) - 4)]
    passages = [TEXTS[2][start:end] for start, end in spans_by_doc[2]]
    assert passages == ["short ÉTÉ answer", "SHORT-ÉTÉ-ANSWER nameless item"]

    clean_df = drop_contaminated(
        docs_df, benchmark(spark), automaton_text_bytes=automaton_text_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[2]]
    )


def test_ngrams_do_not_cross_field_boundaries(spark):
    items_df = create_small_dataframe(
        spark, [("q", "a b c", "d e f")], "item_id string, q string, a string"
    )
    docs_df = create_documents_df(spark, enumerate(["b c d e", "x d e f"]))
    result_df = find_contamination(docs_df, items_df, fields=("q", "a"), window=3)
    assert_same_rows(result_df.select("doc_id", "n_hit"), [(0, 0), (1, 3)])
    assert get_query_plan(result_df).count("per_text(") == 1


def test_empty_inputs_produce_no_matches(spark):
    assert (
        find_contamination(create_documents_df(spark, []), benchmark(spark)).count()
        == 0
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert_same_rows(result_df, [(1, 2, 0, [], [])])


def test_job_matches_reference_sql(spark, sample_tables):
    input_dir = str(sample_tables / "sf0.001")
    assert_matches_sql(
        jobs.benchmark_overlap(spark, input_dir), jobs_sql.BENCHMARK_OVERLAP, input_dir
    )
