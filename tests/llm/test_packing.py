import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from panelcast.llm import jobs, packing
from panelcast.llm.tokens import Encoder
from panelcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    get_tokenizer_path,
)
from tests.llm.test_tokens import encode_with_reference
from tests.support import assert_same_rows

WORD_TOKENIZER = "word_bpe_49k"


def assert_contiguous(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    ends = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        ends == sorted_pdf.offset + sorted_pdf.length
    ).all() and ends.max() <= capacity


@pytest.mark.parametrize("seed", range(20))
def test_each_bin_includes_longest_remaining_piece_and_maximizes_fill(seed):
    rng = random.Random(seed)
    remaining = Counter(rng.choices(rng.sample(range(1, 61), 6), k=12))
    for pattern, num_bins in list(packing.plan_bins(remaining, 60)):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(c) for n in range(12) for c in combinations(others, n)
            )
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 60
            )
            assert pattern <= remaining and longest in pattern
            remaining -= pattern
    assert not remaining


def test_plan_beats_best_fit_decreasing_and_stays_small_for_large_counts():
    # Best-fit decreasing packs 5 with 4, so it needs a third bin.
    assert (
        sum(num_bins for _, num_bins in packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )
    large_counts = {length: 10**12 + length for length in range(1, 65)}
    assert len(list(packing.plan_bins(large_counts, 64))) < 99


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [(n, prose(n, 3 * n)) for n in range(60)] + make_edge_case_rows()
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, rows),
        Encoder(get_tokenizer_path(WORD_TOKENIZER), 1),
        200,
    )
    packed_df = packing.assign_to_sequences(pieces_df, 200)
    packed_pdf = packed_df.toPandas()
    assert_contiguous(packed_pdf, 200)
    assert (
        packed_pdf.sequence_id.nunique() <= math.ceil(packed_pdf.length.sum() / 200) + 1
    )

    sequences = dict(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = [
        (
            p.piece,
            p.start,
            np.frombuffer(sequences[p.sequence_id], "<u4", p.length, 4 * p.offset),
        )
        for p in packed_pdf.itertuples()
    ]
    expected = [
        (start // 200, start, ids[start : start + 200])
        for ids in encode_with_reference(
            get_tokenizer_path(WORD_TOKENIZER), [text for _, text in rows], 1
        )
        for start in range(0, len(ids), 200)
    ]
    assert_same_rows([(*position, ids.tolist()) for *position, ids in actual], expected)


def test_preserves_extra_columns_with_conflicting_names(spark):
    schema = "length int, rank int, shard int, serial int, row int, offset int"
    packed_df = packing.assign_to_sequences(
        create_small_dataframe(spark, [(2, 7, 7, 7, 7, 7)] * 3, schema), 4
    )
    assert_same_rows(
        packed_df, [(2, 7, 7, 7, 7, *position) for position in ((0, 0), (0, 2), (1, 0))]
    )


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        packing.assign_to_sequences(
            create_small_dataframe(spark, [(length,)], "length int"), 4
        )


def test_empty_input_produces_no_pieces(spark):
    assert jobs.pack_documents(create_documents_df(spark, [])).count() == 0


def test_job_uses_minimum_number_of_sequences(spark, data_dir):
    packed_pdf = jobs.packed_pieces(spark, data_dir).toPandas()
    assert_contiguous(packed_pdf, 4096)
    assert packed_pdf.sequence_id.nunique() == math.ceil(packed_pdf.length.sum() / 4096)
