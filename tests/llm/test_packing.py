import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.bin_completion import (
    best_fit_decreasing,
    pack_bins,
    bin_count_lower_bound,
)
from orderlens.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    read_table_columns,
)
from tests.llm.test_tokens import VOCABULARY, checksum, encode_with_reference
from tests.support import assert_rows, create_df


def brute_force_min_bins(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:bin_index], load + sizes[0], *loads[bin_index + 1 :])))
        for bin_index, load in enumerate((*loads, 0))
        if load + sizes[0] <= capacity
    }
    return min(
        brute_force_min_bins(sizes[1:], capacity, candidate) for candidate in candidates
    )


def collect_sequences(packed_pieces, capacity: int) -> dict:
    """Group pieces by sequence ID in offset order, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


def expected_pieces(rows, capacity: int) -> list[tuple]:
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(token_ids[start : start + capacity]),
            token_ids[start : start + capacity],
        )
        for doc_id, token_ids in (
            (doc_id, encode_with_reference(text, 0)) for doc_id, text in rows
        )
        for start in range(0, len(token_ids), capacity)
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(4, 15) | st.integers(1, 30), max_size=9))
def test_pack_bins_finds_optimal_packing(sizes):
    bins = pack_bins(sizes, 30, max_fillings=10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(
        sizes
    ) and all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        bin_count_lower_bound(sizes, 30) <= len(bins) == brute_force_min_bins(sizes, 30)
    )


def test_pack_bins_outperforms_best_fit_and_falls_back_without_search_budget():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(pack_bins(sizes, 100, max_fillings=1000)) == 90
    assert (
        len(pack_bins(sizes, 100, max_fillings=0))
        == len(best_fit_decreasing(sizes, 100))
        == 110
    )


def count_packed_sequences(spark, lengths: list[int], **options) -> int:
    packed_pieces = pack_pieces(
        create_df(spark, "length int", [(length,) for length in lengths]),
        1000,
        **options
    ).collect()
    assert sorted(piece.length for piece in packed_pieces) == sorted(lengths)
    return len(collect_sequences(packed_pieces, 1000))


def test_packing_is_near_optimal_with_many_small_shards(spark):
    lengths = random.Random(0).choices(range(1, 701), k=6000)
    assert (
        count_packed_sequences(spark, lengths, shard_pieces=200)
        <= sum(lengths) / 1000 * 1.003
    )


def test_sharded_packing_outperforms_global_best_fit_on_skewed_lengths(spark):
    lengths = random.Random(0).choices(range(1, 701), k=4000) + [300] * 2000
    assert count_packed_sequences(spark, lengths) < len(
        best_fit_decreasing(lengths, 1000)
    )


def test_edge_cases_round_trip_through_splitting_packing_and_assembly(spark):
    rows = [*make_edge_case_documents(), (1, "a " * 511), (2, "a " * 512)]
    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, rows), VOCABULARY, 0, 512), 512
    )
    collect_sequences(packed_df.collect(), 512)
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual_pieces = [
        (
            *piece[:4],
            tokens_by_sequence[piece.sequence_id][piece.offset :][
                : piece.length
            ].tolist(),
        )
        for piece in packed_df.collect()
    ]
    assert sorted(actual_pieces, key=repr) == sorted(
        expected_pieces(rows, 512), key=repr
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_extra_columns(spark):
    pieces_df = create_df(
        spark,
        "length int, item string, offset string",
        [(length, "mine", "old") for length in (None, 0, 11, 10, 4)],
    )
    packed_df = pack_pieces(pieces_df, 10).drop("sequence_id")
    assert_rows(
        packed_df,
        [
            (None, "mine", None),
            (0, "mine", None),
            (11, "mine", None),
            (10, "mine", 0),
            (4, "mine", 0),
        ],
    )


def test_empty_table(spark):
    assert pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, []), VOCABULARY, 0)
    ).isEmpty()


def test_query_packs_all_pieces_into_fewest_sequences(spark, tiny_dir):
    packed_df = queries.sequence_packing(spark, tiny_dir)
    expected = expected_pieces(
        read_table_columns(tiny_dir, "documents", "doc_id", "text"), 2048
    )
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], checksum(piece[4])) for piece in expected],
    )
    assert len(collect_sequences(packed_df.collect(), 2048)) == math.ceil(
        sum(piece[3] for piece in expected) / 2048
    )
