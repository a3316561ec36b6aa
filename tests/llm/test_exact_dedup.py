import hashlib
import random
import re
from collections import defaultdict

from panelcast.llm import exact_dedup, jobs, jobs_sql
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows


def build_expected_report(rows: list[tuple]) -> list[tuple]:
    """Return the expected duplicate report, with the document text appended to each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    report = []
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            report.append(
                (doc_id, members[0][0], len(members), rank == 0, digest, text)
            )
    return report


def test_text_ids_distinguish_texts_sharing_most_blocks(spark):
    # A two-character alphabet and short blocks produce shared prefixes, swapped blocks and
    # frequent values at every level.
    rng = random.Random(1)
    texts = ["".join(rng.choices("aa😀 \n", k=rng.randint(0, 20))) for _ in range(2000)]
    rows = list(enumerate(texts + ["aaa😀aa aa😀aaa"] * 1000))
    result_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, rows), block_chars=3
    )
    assert_same_rows(result_df, [row[:-1] for row in build_expected_report(rows)])


def test_only_heavy_hitters_get_ids_from_common_value_lookup(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_COMMON_VALUES", 5)
    texts = ["hot"] * 10_000 + [f"warm{n % 20}" for n in range(20_000)]
    text_ids_df = exact_dedup.assign_text_ids(
        create_documents_df(spark, enumerate(texts))
    )
    group_sizes = text_ids_df.groupBy("identity.name").count().collect()
    assert [count for text_id, count in group_sizes if text_id < 0] == [10_000]
    assert [count for text_id, count in group_sizes if text_id >= 0] == [1000] * 20


def test_reports_and_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a\xa0"),
        (2, "A"),
        (None, " a"),
        (3, "a "),
        *[(None, "only")] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    expected = build_expected_report(rows)
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs_df, 50_000),
        [row[:-1] for row in expected],
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df, 200_000)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(x[0], x[-1]) for x in expected if x[3]]
    )


def test_empty_input_produces_no_duplicates(spark):
    assert (
        exact_dedup.find_exact_duplicates(create_documents_df(spark, [])).count() == 0
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, data_dir), jobs_sql.EXACT_COPIES, data_dir
    )
