import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.llm import jaccard_join, jobs, minhash
from panelcast.llm.components import connected_components
from panelcast.llm.minhash import Similarity
from panelcast.llm.words import hash_words
from panelcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support import assert_same_rows, collect_rows, session_settings


def make_shingles(text: str | None, size: int) -> set:
    doc_words = words(text)
    if not doc_words:
        return {text or ""}
    return {
        tuple(doc_words[i : i + size]) for i in range(max(1, len(doc_words) - size + 1))
    }


def compute_expected_clusters(
    rows: list[tuple], shingle_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    shingles = [make_shingles(text, shingle_size) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), cluster_ids, map(len, clusters), degrees)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    doc_words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        doc_words[rng.randrange(len(doc_words))] = f"edit{rng.randrange(3)}"
    return " ".join(doc_words)


def make_near_duplicate_rows() -> list[tuple]:
    """Return test rows for near-duplicate detection.

    Covers a large group with similarities above and below the threshold, a transitive chain,
    pairs at the threshold boundary and documents that share a passage.
    """
    chain_words = prose(1, 600).split()
    texts = [apply_random_edits(prose(2, 120), n, n % 4) for n in range(160)]
    texts += [" ".join(chain_words[10 * n : 10 * n + 110]) for n in range(40)]
    texts += [" ".join(prose(3, 200).split()[:n]) for n in (84, 104)]
    texts += [" ".join(prose(4, 200).split()[:n]) for n in (83, 104)]
    texts += [f"{prose(5, 70)} {prose(100 + n, 25)}" for n in range(60)]
    texts += [
        "One, two",
        "one two!",
        "one two three",
        prose(2, 120).upper(),
        "--- *** ---",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


def test_word_hashes_match_iff_words_are_equal():
    swapped_parts = "aaaaaaaabbbbbbbbcccccccc A aaaaaaaaccccccccbbbbbbbb"
    texts = [*EDGE_CASE_TEXTS, *("x" * n for n in range(30)), swapped_parts]
    hashed = hash_words([(text or "").encode() for text in texts])
    all_words = [word for text in texts for word in words(text)]
    assert np.diff(hashed.offsets).tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(all_words))
        == len(set(hashed.hashes))
        == len(set(zip(all_words, hashed.hashes)))
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert Similarity().posteriors(32)[matches] == pytest.approx(tail, rel=1e-4)


@pytest.mark.parametrize(
    ("shared_words", "fewest", "most"), [(84, 2000, 2000), (44, 0, 5)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, fewest, most
):
    texts = [
        prose(n, size).encode() for n in range(2000) for size in (104, shared_words)
    ]
    signatures = minhash.compute_signatures(*minhash.compute_shingle_sets(texts, 5))
    left = np.arange(0, len(texts), 2)
    match_rate = (signatures[left] == signatures[left + 1]).mean()
    assert match_rate == pytest.approx((shared_words - 4) / 100, abs=0.005)
    assert (
        fewest
        <= len(minhash.prune_candidates(signatures, left, left + 1, Similarity())[0])
        <= most
    )


def test_tiled_buckets_emit_each_edge_once(spark):
    rows = make_near_duplicate_rows()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result_df = jaccard_join.find_near_duplicates(
            create_documents_df(spark, rows), block_nodes=30
        )
    assert_same_rows(result_df, compute_expected_clusters(rows))


def test_keeps_one_row_per_cluster_with_custom_similarity_config(spark):
    docs_df = create_documents_df(spark, make_near_duplicate_rows())
    deduped_df = jaccard_join.drop_near_duplicates(
        docs_df, Similarity(3, 0.55), block_nodes=30
    )
    assert deduped_df.columns == docs_df.columns
    report = zip(
        compute_expected_clusters(make_near_duplicate_rows(), 3, 0.55),
        make_near_duplicate_rows(),
    )
    representatives = {
        row for (doc_id, cluster_id, *_), row in report if doc_id == cluster_id
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), representatives)


def test_dense_cluster_is_linked_without_pairwise_tile_comparisons(spark, monkeypatch):
    tile_counts = []
    original_prune = jaccard_join.prune_tiles

    def count_and_prune(tiles, similarity):
        tile_counts.append(tiles.count())
        return original_prune(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "prune_tiles", count_and_prune)
    rows = [(n, f"{prose(1, 100)} page{n}") for n in range(3000)]
    result_df = jaccard_join.find_near_duplicates(create_documents_df(spark, rows))
    assert_same_rows(result_df, [(n, 0, 3000, 2999) for n in range(3000)])
    assert tile_counts[0] < 30


def test_long_chain_forms_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, 101), (101, 100), (7, 7)]
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert (
        len({labels[n] for n in range(61)}) == 1
        and labels[100] == labels[101] != labels[0]
    )


def test_empty_input_produces_no_near_duplicates(spark):
    assert (
        jaccard_join.find_near_duplicates(create_documents_df(spark, [])).count() == 0
    )


def test_job_matches_all_pairs_comparison(spark, data_dir):
    rows = collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        jobs.near_duplicates(spark, data_dir), compute_expected_clusters(rows)
    )
