"""Tokenize and shingle batches of texts using flat arrays.

Tokens are dictionary-encoded, so each distinct token is processed once per batch and all other
operations run on integer codes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio, the usual odd multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token in ``codes``, stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    return _without_empty_words(pc.ascii_split_whitespace(texts))


def split_into_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    tokens = split_on_whitespace(texts)
    subtokens = _without_empty_words(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+")
    )
    terms = pa.LargeListArray.from_arrays(subtokens.offsets, subtokens.codes).take(
        tokens.codes
    )
    return TokenizedTexts(
        subtokens.vocabulary,
        terms.flatten().to_numpy(),
        terms.offsets.to_numpy()[tokens.offsets],
    )


def _without_empty_words(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer arrays element-wise into one array of order-sensitive hashes."""
    combined = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        combined += column
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def shingle_hashes(tokens: TokenizedTexts, size: int) -> list[np.ndarray]:
    """Return a 64-bit hash of every shingle of ``size`` consecutive tokens in each text.

    A text with fewer than ``size`` tokens yields a single shingle. A text with no tokens yields none.
    """
    lengths = np.diff(tokens.offsets)
    padded = np.insert(tokens.hashes(), np.repeat(tokens.offsets[1:], size), 0)
    hashes = combine_hashes(
        [padded[shift : len(padded) - size + shift] for shift in range(size)]
    )
    starts = tokens.offsets[:-1] + size * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return [
        hashes[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
