"""Executor-side shingling, MinHash signatures and LSH band keys for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.words import (
    combine_hashes,
    lengths_to_offsets,
    shingle_hashes,
    split_on_whitespace,
)

# Number of shingles hashed at a time, chosen so the working set fits in the CPU cache.
_CHUNK_SIZE = 512
_SIGNATURE_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Uses the widest bands for which a pair exactly at the threshold has a false negative
    probability of at most ``max_miss``. That probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.hashes < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"sizes must be positive and percent at most 100, got {self}"
            )

    @cached_property
    def band_rows(self) -> int:
        """The number of MinHash values per LSH band."""
        valid_sizes = [
            n for n in range(1, self.hashes + 1) if self.miss_chance(n) <= self.max_miss
        ]
        return max(valid_sizes, default=1)

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature positions for a pair to remain a candidate."""
        threshold = self.percent / 100
        std_dev = math.sqrt(self.hashes * threshold * (1 - threshold))
        return math.floor(self.hashes * threshold - _SIGNATURE_DEVIATIONS * std_dev)

    @cached_property
    def _coefficients(self) -> np.ndarray:
        samples = np.random.RandomState(self.seed).randint(
            2**32, size=(2, self.hashes, 1)
        )
        return (samples | [[[1]], [[0]]]).astype(np.uint32)

    def miss_chance(self, band_rows: int) -> float:
        """Return the probability that a pair exactly at the threshold shares no band."""
        return (1 - (self.percent / 100) ** band_rows) ** (self.hashes // band_rows)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Only A-Z are lowercased."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        sorted_hashes = (
            np.sort(h.view(np.int64)) for h in shingle_hashes(words, self.shingle_words)
        )
        return [np.concatenate([h[:1], h[1:][h[1:] != h[:-1]]]) for h in sorted_hashes]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every multiply-add hash ``a * x + b (mod 2**32)``."""
        multipliers, addends = self._coefficients
        result = np.full((len(sets), self.hashes), 2**32 - 1, np.uint32)
        for signature, shingles in zip(result, sets, strict=True):
            for start in range(0, len(shingles), _CHUNK_SIZE):
                hashed = multipliers * shingles[start : start + _CHUNK_SIZE].astype(
                    np.uint32
                )
                hashed += addends
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return result

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, together with its band index, to a 64-bit key."""
        n_bands = self.hashes // self.band_rows
        rows = [
            signatures[:, row * n_bands : (row + 1) * n_bands]
            for row in range(self.band_rows)
        ]
        return combine_hashes([*rows, np.arange(n_bands, dtype=np.uint64)]).view(
            np.int64
        )

    def connect(
        self,
        sets: Sequence[np.ndarray],
        signatures: np.ndarray,
        labels: np.ndarray,
        n_probes: int,
    ) -> np.ndarray:
        """Merge the component ``labels`` of matching documents, keeping the smallest label.

        The first ``n_probes`` documents are compared with the rest, or with each other if there
        are no others. Pairs already in the same component are skipped. The remaining pairs are
        prefiltered by signature agreement, then verified by exact Jaccard similarity.
        """
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        for i in range(n_probes):
            candidates = np.arange(
                i + 1 if n_probes == len(sets) else n_probes, len(sets)
            )
            candidates = candidates[labels[candidates] != labels[i]]
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[i], axis=1
            )
            candidates = candidates[agreement >= self.min_agreement]
            if len(candidates) == 0:
                continue
            flattened = np.concatenate([sets[j] for j in candidates])
            is_shared = (
                sets[i].take(np.searchsorted(sets[i], flattened), mode="clip")
                == flattened
            )
            intersections = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            unions = sizes[i] + sizes[candidates] - intersections
            matched_labels = labels[
                [i, *candidates[100 * intersections >= self.percent * unions]]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels
