"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007).

Terms are word bigrams. With unigrams, the most frequent words of a language would dominate the
fingerprint and make all texts in that language look similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import small_side
from footfall.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    shingle_hashes,
    split_on_whitespace,
)
from footfall.llm.workers import map_texts, distribute_package
from footfall.operators.joins import lookup_join
from footfall.session import materialize

FINGERPRINT_BITS = 64
TERM_WORDS = 2
# Sums over this many terms are exact in float32.
_TERMS_PER_BATCH = 2**16
_COMPARISONS_PER_BATCH = 2**20


def simhash(terms: np.ndarray) -> int:
    """Compute the SimHash of 64-bit terms, weighting each distinct one by ``1 + floor(log2(count))``."""
    unique_terms, counts = np.unique(terms, return_counts=True)
    weights = np.frexp(counts)[1].astype(np.float32)
    set_bit_weights = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(unique_terms), _TERMS_PER_BATCH):
        batch = slice(start, start + _TERMS_PER_BATCH)
        bits = np.unpackbits(unique_terms[batch].astype(">u8").view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        set_bit_weights += np.einsum("t,tb->b", weights[batch], bits.astype(np.float32))
    bit_scores = 2 * set_bit_weights - weights.sum(dtype=np.float64)
    return int.from_bytes(np.packbits(bit_scores > 0), "big", signed=True)


def add_fingerprints(
    docs: DataFrame, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add or replace the ``output`` column with the text's 64-bit SimHash, without a shuffle.

    The fingerprint depends only on the text and ignores case and spacing. A single-word text uses
    that word as its term. Null texts and texts with no words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = split_on_whitespace(texts)
        words = words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
        return pa.array(map(simhash, shingle_hashes(words, TERM_WORDS)), pa.int64())

    return docs.withColumn(
        output, map_texts(docs.sparkSession, text, compute_fingerprints, "bigint")
    )


def hamming_similarity(left: str, right: str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(F.col(left).bitwiseXOR(F.col(right))) / FINGERPRINT_BITS


@dataclass(frozen=True)
class BlockTables:
    """Index layout for an exact search for fingerprints within Hamming distance ``radius``.

    Fingerprints are split into ``blocks`` blocks of bits. Near-duplicates match on at least
    ``blocks - radius`` of them, so there is one table per combination of that many blocks, keyed on
    those blocks. More blocks mean more tables with longer keys. A key with more than ``tile_size``
    fingerprints is split into tiles to distribute its comparisons across tasks.
    """

    radius: int = 3
    blocks: int = 6
    tile_size: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.radius < self.blocks <= FINGERPRINT_BITS or self.tile_size < 1:
            raise ValueError(
                f"radius must be below blocks, and blocks at most {FINGERPRINT_BITS}: {self}"
            )

    @cached_property
    def masks(self) -> np.ndarray:
        """The bitmask that extracts each table's key from a fingerprint."""
        boundaries = [
            FINGERPRINT_BITS * i // self.blocks for i in range(self.blocks + 1)
        ]
        block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
        key_masks = [
            sum(subset)
            for subset in combinations(block_masks, self.blocks - self.radius)
        ]
        return np.array(key_masks, np.uint64).view(np.int64)

    def reports(self, table_ids: np.ndarray, xor_values: np.ndarray) -> np.ndarray:
        """Return the indices of comparisons with a nonzero Hamming distance within the radius.

        To avoid duplicates, a pair is only reported for the first table in which it shares a key.
        """
        matches = np.flatnonzero(
            np.bitwise_count(xor_values.view(np.uint64)) <= self.radius
        )
        first_table_ids = np.argmax(xor_values[matches, None] & self.masks == 0, axis=1)
        return matches[
            (first_table_ids == table_ids[matches]) & (xor_values[matches] != 0)
        ]


def find_near_fingerprints(
    docs: DataFrame,
    tables: BlockTables = BlockTables(),
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """Return one ``low``, ``high``, ``distance`` row per pair of distinct fingerprints within the radius.

    Identical fingerprints are deduplicated; join back to the input to get their documents. Null
    fingerprints are ignored.
    """

    def build_pairs(left: pa.StructArray, right: pa.StructArray) -> pa.Table:
        table = pa.table({"low": left.field("value"), "high": right.field("value")})
        return table.filter(pc.field("low") < pc.field("high"))

    values = docs.select(F.col(fingerprint).alias("value"))
    distinct_values = materialize(values.distinct()).dropna()
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    pairs = _search_near_pairs(
        distinct_values, tables, build_pairs, "low BIGINT, high BIGINT"
    )
    return pairs.withColumn("distance", distance)


def count_near_documents(
    docs: DataFrame,
    tables: BlockTables = BlockTables(),
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """Count the exact-match (``n_equal``) and near-duplicate (``n_near``) rows for each fingerprint.

    Pairs are aggregated in the task that finds them instead of being emitted, so a dense cluster of
    near-duplicates produces no more output than unrelated texts. Null fingerprints are ignored.
    """

    def sum_neighbor_counts(left: pa.StructArray, right: pa.StructArray) -> pa.Table:
        table = pa.table({"value": left.field("value"), "n": right.field("count")})
        summed = table.group_by("value", use_threads=False).aggregate([("n", "sum")])
        return summed.select(["value", "n_sum"])

    counts = materialize(
        docs.groupBy(F.col(fingerprint).alias("value")).count()
    ).dropna()
    partial_sums = _search_near_pairs(
        counts, tables, sum_neighbor_counts, "value BIGINT, n_sum BIGINT"
    )
    totals = partial_sums.groupBy("value").agg(F.sum("n_sum").alias("n_near"))
    return counts.join(totals, "value", "left").select(
        F.col("value").alias(fingerprint),
        F.col("count").alias("n_equal"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def _search_near_pairs(
    fingerprints: DataFrame,
    tables: BlockTables,
    process_pairs: Callable[[pa.StructArray, pa.StructArray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_pairs``, in batches, to all ordered row pairs with a near-duplicate ``value``."""
    distribute_package(fingerprints.sparkSession)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch["own"].flatten(), batch["other"].flatten()
            left_values, right_values = (
                side.field("value").to_numpy() for side in (left, right)
            )
            for tile_idx, left_idx, right_idx in _iter_comparison_batches(
                batch["own"], batch["other"]
            ):
                xor_values = left_values[left_idx] ^ right_values[right_idx]
                matches = tables.reports(
                    batch["table"].to_numpy()[tile_idx], xor_values
                )
                yield from process_pairs(
                    left.take(left_idx[matches]), right.take(right_idx[matches])
                ).to_batches()

    return _build_tiles(fingerprints, tables).mapInArrow(compare_tiles, schema)


def _build_tiles(fingerprints: DataFrame, tables: BlockTables) -> DataFrame:
    """Return one row per tile: its ``table`` and bounded lists ``own`` and ``other`` that share a key."""
    keys = F.array(*[F.col("value").bitwiseAND(mask) for mask in tables.masks.tolist()])
    entries = fingerprints.select("*", F.posexplode(keys).alias("table", "key"))
    # Most keys have a single fingerprint and need no comparison.
    shared_keys = materialize(
        entries.groupBy("table", "key")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
        .select("table", "key", F.ceil(F.col("size") / tables.tile_size).alias("parts"))
    )
    bucket = F.pmod(F.xxhash64("value"), "parts")
    is_left = F.col("is_own")
    row = F.struct(*fingerprints.columns)
    tile = F.when(is_left, F.array(bucket, "partner")).otherwise(
        F.array("partner", bucket)
    )
    return (
        lookup_join(entries, small_side(shared_keys), ["table", "key"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("is_own", F.explode(F.lit([True, False])))
        .groupBy("table", "key", tile)
        .agg(
            F.collect_list(F.when(is_left, row)).alias("own"),
            F.collect_list(F.when(~is_left, row)).alias("other"),
        )
        .select("table", "own", "other")
    )


def _iter_comparison_batches(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each comparison's tile index and flat left and right indices, batching small tiles."""
    left_sizes, right_sizes = (
        pc.list_value_length(side).to_numpy() for side in (left, right)
    )
    left_offsets = lengths_to_offsets(left_sizes)
    right_offsets = lengths_to_offsets(right_sizes)
    pair_counts = left_sizes.astype(np.int64) * right_sizes
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _COMPARISONS_PER_BATCH)) + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(pair_counts)]):
        offsets = lengths_to_offsets(pair_counts[start:end])
        parent_idx = offsets_to_parent_indices(offsets)
        tile_idx = parent_idx + start
        rows, columns = np.divmod(
            np.arange(len(parent_idx)) - offsets[parent_idx], right_sizes[tile_idx]
        )
        yield tile_idx, left_offsets[tile_idx] + rows, right_offsets[tile_idx] + columns
