"""Token counting and encoding for a BPE vocabulary in the ``tokenizers`` JSON format.

Texts are split at word boundaries into chunks that tokenize independently. Chunks repeat often and
each worker caches their results, so most of the work is a vectorised lookup.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from footfall.llm.words import hash_strings, lengths_to_offsets
from footfall.llm.workers import map_texts

_MEMO_BYTES = 48 << 20
_REMEMBERED_WORDS = 2**17
_LONGEST_REMEMBERED_WORD = 64
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_BEFORE_WIDE_SPACE_END = [0x80, 0x81, 0x9A, 0xC2]
# Model and added-token options that would change how chunks are tokenized.
_UNSUPPORTED_OPTIONS = "dropout continuing_subword_prefix ignore_merges single_word lstrip rstrip normalized".split()
_PROBE_TEXT = "It's 1 2,  (x).\nNext\t line:\r\n\n é   ! "


def count_bpe_tokens(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return a word's token count after applying BPE merges. Mutates ``symbols`` in place.

    The symbols form a linked list, and a heap orders adjacent pairs by rank, then position.
    Entries invalidated by an earlier merge are skipped when popped. Runs in ``O(n log n)`` for a
    word of any length and never looks up token ids.
    """
    n_symbols, get_rank = len(symbols), ranks.get
    heap = [
        (rank, pos) for pos, rank in enumerate(map(get_rank, pairwise(symbols))) if rank
    ]
    heapify(heap)
    # The empty string never merges, so it is the sentinel for both list ends and removed nodes.
    symbols.append("")
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_pos[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_pos[left], next_pos[right]
        next_pos[left], prev_pos[after] = after, left
        n_merges += 1
        if rank := get_rank((symbols[before], merged)):
            heappush(heap, (rank, before))
        if rank := get_rank((merged, symbols[after])):
            heappush(heap, (rank, left))
    return n_symbols - n_merges


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying. Return the chunks and the index of each text's first chunk.

    A chunk starts at a space or newline that follows non-whitespace, or at a comma or period that
    follows a lowercase ASCII letter.
    """
    texts = texts.cast(pa.string())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    prev, curr = data[1:-1], data[2:]
    at_space = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    at_punctuation = ((curr == ord(",")) | (curr == ord("."))) & (
        prev - np.uint8(ord("a")) < 26
    )
    splits = np.flatnonzero(at_space | at_punctuation)
    splits = splits[~np.isin(data[splits], _BEFORE_WIDE_SPACE_END)] + 2 + offsets[0]
    insert_positions = np.searchsorted(splits, offsets)
    starts = np.insert(splits, insert_positions, offsets).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data_buffer
    )
    return chunks, insert_positions + np.arange(len(offsets))


class _ArrowCache:
    """Memoizes a string function in Arrow arrays. The whole cache is cleared when full."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._keys, self._values = pa.array([""]), self._compute([""])
        # Sorted key hashes and their key indices. A final sentinel keeps every search in bounds.
        self._hashes, self._places = np.array([2**32 - 1], np.uint32), np.zeros(
            1, np.int32
        )

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._forget()
        encoded = strings.dictionary_encode()
        hashes = hash_strings(encoded.dictionary).astype(np.uint32)
        order = np.argsort(hashes)
        keys = encoded.dictionary.take(order)
        hashes = hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        indices = self._places[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._keys.take(indices), keys)
        ).to_numpy()

        indices[misses] = len(self._keys) + np.arange(len(misses))
        computed = self._compute(
            keys.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        self._keys = pa.concat_arrays([self._keys, keys.take(misses)])
        self._values = pa.concat_arrays([self._values, computed])
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], indices[misses])
        # Arrow's pool would retain the old buffers, which are too small to reuse as the cache grows.
        pa.default_memory_pool().release_unused()
        return self._values.take(indices[np.argsort(order)]).take(encoded.indices)


class Vocabulary:
    """A tokenizer that applies no truncation or padding and adds no special tokens to a text."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._normalizer, self._splitter = (
            self._library.normalizer,
            self._library.pre_tokenizer,
        )
        self._require_support(config)

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._merge_short_word = lru_cache(_REMEMBERED_WORDS)(self._merge_word)
        self._counts = _ArrowCache(
            lambda chunks: pa.array(map(self._count_chunk, chunks), pa.int32())
        )
        token_ids = self._library.get_vocab().values()
        ids_type = pa.list_(pa.from_numpy_dtype(np.min_scalar_type(max(token_ids))))
        self._ids = _ArrowCache(
            lambda chunks: pa.array(map(self._encode_chunk, chunks), ids_type)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, text_offsets = split_into_chunks(texts)
        return np.diff(
            lengths_to_offsets(self._counts(chunks).to_numpy())[text_offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        chunks, text_offsets = split_into_chunks(texts)
        ids = self._ids(chunks)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    @cached_property
    def _ranks(self) -> dict[tuple[str, str], int]:
        """The 1-based rank of each BPE merge pair."""
        merges = json.loads(self._definition)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return {(left, right): rank for rank, (left, right) in enumerate(pairs, 1)}

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _merge_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        return count_bpe_tokens(symbols, self._ranks)

    def _count_word(self, word: str) -> int:
        is_cacheable = len(word) <= _LONGEST_REMEMBERED_WORD
        return self._merge_short_word(word) if is_cacheable else self._merge_word(word)

    def _count_chunk(self, chunk: str) -> int:
        parts = self._special.split(chunk)
        words = [word for part in parts for word in self._words(part)]
        return len(parts) - 1 + sum(map(self._count_word, words))

    def _encode_chunk(self, chunk: str) -> list[int]:
        return self._library.encode(chunk, add_special_tokens=False).ids

    def _require_support(self, config: dict) -> None:
        model = config["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("only byte-level BPE vocabularies are supported")
        sections = (model, *config["added_tokens"])
        unsupported = [
            name
            for name in _UNSUPPORTED_OPTIONS
            if any(section.get(name) for section in sections)
        ]
        if unsupported:
            raise ValueError(f"the tokenizer setting {unsupported[0]} is not supported")
        chunks = split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
        chunked_words = [word for chunk in chunks for word in self._words(chunk)]
        special_tokens = ["", *(token["content"] for token in config["added_tokens"])]
        special_token_chunks = split_into_chunks(pa.array(special_tokens))[
            0
        ].to_pylist()
        if (
            chunked_words != self._words(_PROBE_TEXT)
            or special_token_chunks != special_tokens
        ):
            raise ValueError(
                "tokens must not reach from a word into the space or mark after it"
            )


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """Load the vocabulary, reusing it and its caches across tasks in the same Python worker."""
    return Vocabulary(definition)


def broadcast_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents. A bare file name is resolved in ``TOKENIZER_DIR``."""
    path = Path(tokenizer)
    if path.name == tokenizer:
        path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add or replace ``n_tokens``, matching the count from the ``tokenizers`` library.

    No BOS or EOS token is added, a special token inside a text counts as one token, and a null text
    has zero tokens. ``tokenizer`` is a path on the driver, or the name of a file in
    ``TOKENIZER_DIR``. Requires no shuffle.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(load_vocabulary(definition.value).count(texts))

    return docs.withColumn(
        "n_tokens", map_texts(docs.sparkSession, text, count_batch, "bigint")
    )
