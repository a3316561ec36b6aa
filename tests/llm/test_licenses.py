import pytest

from panelcast.llm import jobs, jobs_sql
from panelcast.llm.license_templates import NOTICES, Template
from panelcast.llm.licenses import scan_licenses
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose, words
from tests.support import assert_matches_sql, assert_same_rows

BSD_WORDS = words(next(notice.text for notice in NOTICES if notice.label == "bsd"))


def collect_license_spans(docs_df, *templates) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_words,
            [(s.label, s.first_word, s.end_word, s[-1]) for s in row.spans],
        )
        for row in scan_licenses(docs_df, *templates).collect()
    ]


def test_finds_all_license_names_without_false_positives(spark):
    repeated_mit = "MIT license, mit\nLICENSE"
    rows = [
        (1, repeated_mit),
        (1, repeated_mit),
        (1, "GNU Lesser General Public License"),
        (None, f"{prose(1, 30_000)} Apache_License"),
        (
            2,
            "submit license; MİT license; MIT licenses; general license; general public",
        ),
    ]
    mit_spans = [("mit", 0, 2, 1.0), ("mit", 2, 4, 1.0)]
    expected = [
        (1, 4, mit_spans),
        (1, 4, mit_spans),
        (1, 5, [("lgpl", 1, 5, 1.0), ("gpl", 2, 5, 1.0)]),
        (None, 30_002, [("apache", 30_000, 30_002, 1.0)]),
        (2, 10, []),
    ]
    expected += [
        (doc_id, len(words(text)), []) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        collect_license_spans(create_documents_df(spark, rows + make_edge_case_rows())),
        expected,
    )


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    size = len(BSD_WORDS)
    texts = [
        ["intro", *BSD_WORDS, *BSD_WORDS],
        [*BSD_WORDS[:12], "two", "more", *BSD_WORDS[12:25], *BSD_WORDS[26:]],
        BSD_WORDS[: size // 2],
        BSD_WORDS[size // 2 :] + BSD_WORDS[: size // 2],
        BSD_WORDS[:4] * 30,
    ]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    assert [spans for *_, spans in sorted(collect_license_spans(docs_df))] == [
        [("bsd", 1, 1 + size, 1.0), ("bsd", 1 + size, 1 + 2 * size, 1.0)],
        [("bsd", 0, size + 1, pytest.approx(1 - 3 / (size + 1)))],
        [],
        [],
        [],
    ]


def test_supports_single_word_and_non_ascii_templates(spark):
    docs_df = create_documents_df(spark, [(1, "Ärger ärger GEMEINFREI")])
    actual = collect_license_spans(
        docs_df, [Template("free", "gemeinfrei"), Template("upper", "Ärger")]
    )
    assert actual == [(1, 3, [("upper", 0, 1, 1.0), ("free", 2, 3, 1.0)])]
    with pytest.raises(ValueError, match="one word"):
        scan_licenses(docs_df, [Template("blank", "...")])


def test_empty_input_produces_no_license_spans(spark):
    assert collect_license_spans(create_documents_df(spark, [])) == []


def test_job_matches_reference_sql_and_preserves_base_labels(spark, data_dir):
    actual = jobs.license_mentions(spark, data_dir).toArrow()
    assert_matches_sql(
        actual.drop(["labels", "score"]), jobs_sql.LICENSE_NAMES, data_dir
    )
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.7 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
