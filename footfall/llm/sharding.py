"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
stored. Growing from ``n`` to ``m`` shards moves a fraction ``1 - n / m`` of the keys, all of them
to the new shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import add_row_numbers
from footfall.llm.workers import distribute_package

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each uint64 key. Vectorized, with about ``ln(n_shards)`` jumps each."""
    result = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        target = (result[active] + 1.0) * (2.0**31 / ((state >> np.uint64(33)) + 1.0))
        in_range = target < n_shards
        active, state = active[in_range], state[in_range]
        result[active] = target[in_range]
    return result


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", output_col: str = "shard"
) -> DataFrame:
    """Assign each row a shard from 0 to ``n_shards - 1``, without a shuffle.

    The key is hashed as a string, so widening its type does not change assignments. Equal keys
    share a shard, as do all null keys. ``output_col`` is replaced if it already exists.
    """
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit number, got {n_shards}")
    distribute_package(df.sparkSession)

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    # Make the column non-nullable so downstream joins do not rerun the UDF for their null check.
    shard = F.coalesce(jump_hash_udf(F.xxhash64(F.col(key).cast("string"))), F.lit(0))
    return df.withColumn(output_col, shard)


def assign_slots(
    sharded_df: DataFrame, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace ``slot``, a contiguous zero-based row number within each ``shard``.

    Rows follow a deterministic pseudo-random order of ``key_cols``, and duplicate rows get
    adjacent slots. Numbering is distributed across tasks, even for a shard skewed by a hot key.
    """
    return add_row_numbers(sharded_df, "shard", key_cols, "slot")


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    sharded_df = assign_shards(
        assign_shards(df, n_shards, key), new_n_shards, key, "new_shard"
    )
    return sharded_df.filter(F.col("shard") != F.col("new_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``. Large shards span multiple files."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
