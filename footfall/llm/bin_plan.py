"""Plan sequence bin packing from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so planning only needs their histogram. A single plan
covers the whole corpus, and its cost depends on the sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """An ordered layout of (length, copies) pairs and the number of ``sequences`` that use it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


class PlacementRun(NamedTuple):
    """Placement of the chunks of one length with ranks in ``[first_rank, end_rank)``.

    Each sequence from ``first_sequence`` onwards gets ``copies`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def plan_packing(counts: np.ndarray) -> list[PackingPattern]:
    """Pack ``counts[length]`` chunks per length into sequences of capacity ``len(counts) - 1``."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Apply Martello and Toth's reduction (1990); return the fixed patterns and remaining counts.

    A set of chunks A dominates a set B if B can be partitioned into subsets that each fit in place
    of a distinct chunk of A. If a set of up to three dominates every feasible set with the same
    first chunk, some optimal packing contains it. Removing chunks only eliminates alternatives, so
    the pattern is repeated as many times as the counts allow.
    """
    counts, capacity, fixed_patterns = counts.copy(), len(counts) - 1, []
    while True:
        n_fixed_before = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                dominant_lengths = _find_dominant_lengths(counts, capacity - length)
                counts[length] += 1
                if dominant_lengths is None:
                    break
                contents = tuple(Counter((length, *dominant_lengths)).items())
                n_sequences = int(
                    min(counts[size] // copies for size, copies in contents)
                )
                for size, copies in contents:
                    counts[size] -= n_sequences * copies
                fixed_patterns.append(PackingPattern(contents, n_sequences))
        if len(fixed_patterns) == n_fixed_before:
            return fixed_patterns, counts


def _find_dominant_lengths(
    counts: np.ndarray, free_space: int
) -> tuple[int, ...] | None:
    """Return the dominant set of lengths that fits in ``free_space``, or None if not provable."""
    if counts[free_space]:
        return (free_space,)
    lengths = np.flatnonzero(counts[:free_space])
    candidates = np.repeat(lengths, np.minimum(counts[lengths], 3))
    if len(candidates) == 0:
        return ()
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    # At most two more chunks fit. Pair each candidate with the longest earlier one that still fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            range(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    longest = candidates[-1]
    exceeds_longest = longer + shorter > longest
    if not exceeds_longest.any():
        return (int(longest),)
    if pair_idx[-1] >= 0 and shorter[exceeds_longest].max() == shorter[-1]:
        return int(longest), int(shorter[-1])
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Place chunks longest first in the fullest sequence that fits, batching identical sequences."""
    capacity = len(counts) - 1
    # Sorted by free space. The last entry is a sentinel with more empty sequences than chunks.
    bins = [(capacity, PackingPattern((), int(counts.sum()) + 1))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            free_space, (contents, n_sequences) = bins.pop(bisect_left(bins, (length,)))
            # The selected sequence remains the best fit until another chunk no longer fits.
            copies = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // copies)
            n_remaining -= n_filled * copies
            extended_pattern = PackingPattern((*contents, (length, copies)), n_filled)
            insort(bins, (free_space - copies * length, extended_pattern))
            if n_filled < n_sequences:
                insort(
                    bins, (free_space, PackingPattern(contents, n_sequences - n_filled))
                )
    return [pattern for _, pattern in bins[:-1]]


def build_placement_runs(patterns: list[PackingPattern]) -> list[PlacementRun]:
    """Map the chunk ranks of each length to zero-based sequence numbers and offsets."""
    runs, first_sequence, next_rank = [], 0, Counter()
    for contents, n_sequences in patterns:
        offset = 0
        for length, copies in contents:
            end_rank = next_rank[length] + n_sequences * copies
            runs.append(
                PlacementRun(
                    length, next_rank[length], end_rank, copies, first_sequence, offset
                )
            )
            next_rank[length] = end_rank
            offset += length * copies
        first_sequence += n_sequences
    return runs
