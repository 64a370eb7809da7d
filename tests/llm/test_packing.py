from collections import Counter
from functools import cache
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.bin_plan import (
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
    build_placement_runs,
)
from footfall.llm.packing import assemble_sequences, place_pieces, tokenize_into_pieces
from tests.llm.corpus import create_documents_df, edge_case_documents, sort_rows, prose
from tests.llm.test_tokens import TOKENIZER_FILES, reference_token_ids
from tests.support import create_df, collect_sorted_rows

CAPACITY = 30


def histogram(lengths, capacity=CAPACITY):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@cache
def fewest_sequences(lengths, remaining_capacity=0):
    if not lengths:
        return 0

    def count_with_next_piece(index):
        size = lengths[index]
        rest = lengths[:index] + lengths[index + 1 :]
        if size <= remaining_capacity:
            return fewest_sequences(rest, remaining_capacity - size)
        return 1 + fewest_sequences(rest, CAPACITY - size)

    return min(map(count_with_next_piece, range(len(lengths))))


def assert_contiguous(placed_df, capacity):
    placements = collect_sorted_rows(
        placed_df.select("sequence_id", "offset", "length")
    )
    for _, sequence in groupby(placements, key=lambda placement: placement[0]):
        next_offset = 0
        for _, offset, length in sequence:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(4, 22) | st.integers(1, CAPACITY), max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_by_dominance(histogram(lengths))
    remaining_lengths = tuple(np.repeat(np.arange(CAPACITY + 1), remaining).tolist())
    assert count_sequences(fixed) + fewest_sequences(
        remaining_lengths
    ) == fewest_sequences(tuple(sorted(lengths)))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    planned_loads = Counter()
    for contents, sequences in best_fit_decreasing(histogram(lengths)):
        planned_loads[sum(length * copies for length, copies in contents)] += sequences
    assert planned_loads == Counter(bin_loads)
    placed_counts = {
        run.length: run.end_rank
        for run in build_placement_runs(plan_packing(histogram(lengths)))
    }
    assert placed_counts == Counter(lengths)


def test_dominance_reduction_finds_singles_pairs_and_triples_at_scale():
    fixed, remaining = reduce_by_dominance(
        histogram([99, 70, 30, 51, 25, 23], 100) * 10**10
    )
    assert [[length for length, _ in pattern.contents] for pattern in fixed] == [
        [99],
        [70, 30],
        [51, 25, 23],
    ]
    assert count_sequences(fixed) == 3 * 10**10 and not remaining.any()


def test_documents_round_trip_through_packed_sequences(spark):
    rows = edge_case_documents() + [
        (100 + n, prose(n, words=n % 30 if n % 3 else 9)) for n in range(300)
    ]
    placed_df = place_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows), TOKENIZER_FILES[0], 1, 64
        ),
        64,
    )
    assert_contiguous(placed_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(placed_df).collect()
    }
    unpacked_pieces = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in placed_df.collect()
    ]
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows
    ]
    assert sort_rows(unpacked_pieces) == sort_rows(
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert len(sequences) <= sum(len(ids) for _, ids in tokenized_docs) / 64 + 8


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, []), TOKENIZER_FILES[0], 1
    )
    assert assemble_sequences(place_pieces(pieces_df)).count() == 0


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id BIGINT, piece INT, length BIGINT"
    )
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        place_pieces(pieces_df, 8)
