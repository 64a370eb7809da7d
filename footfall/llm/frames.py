"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.session import materialize, get_shuffle_partitions

MAX_BROADCAST_KEYS = 500_000
# Delete shuffle files once a result is materialized instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each Bloom filter block has eight 64-bit words, which caps the filter at 32 MB.
_BLOCK_WORDS, _MAX_BLOCKS = 8, 500_000
# These block loads give false positive rates of about 0.1% and 30%, respectively.
_KEYS_PER_BLOCK, _MAX_KEYS_PER_BLOCK = 32, 128


def sanitize_text(text: Column | str) -> Column:
    """Convert ``text`` to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing:
        name = f"_{name}"
    return name


def small_side(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if it has at most MAX_BROADCAST_KEYS rows."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates whose ``keys`` may be in ``keys_df`` and definite non-matches.

    When the materialized ``keys_df`` is too large to broadcast, a size-bounded Bloom filter is
    broadcast instead to keep long texts out of the join's shuffle. If no filter is needed, or there
    are so many keys that most rows would pass it, all rows are candidates. Matching is null-safe.
    """
    return prefilter_each_by_keys([df], keys, keys_df)[0]


def prefilter_each_by_keys(
    dfs: Sequence[DataFrame], keys: Sequence[Column], keys_df: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Apply ``prefilter_by_keys`` to DataFrames with the same schema, building the filter once."""
    first_df, n_keys = dfs[0], keys_df.count()
    if not MAX_BROADCAST_KEYS < n_keys <= _MAX_BLOCKS * _MAX_KEYS_PER_BLOCK:
        return [(df, df.limit(0)) for df in dfs]
    n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    # Cast both sides to a common type, since the hash depends on the data type.
    key_types = [
        field.dataType for field in first_df.select(*keys).union(keys_df).schema
    ]

    def hash_to_block_and_bits(values: Sequence[Column]) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(
            *[value.cast(dtype) for value, dtype in zip(values, key_types, strict=True)]
        )
        positions = [
            F.shiftright(F.xxhash64(key_hash), 6 * i) for i in range(_BLOCK_WORDS)
        ]
        one = F.lit(1).cast("long")
        bits = [
            F.call_function("shiftleft", one, pos.bitwiseAND(63).cast("int"))
            for pos in positions
        ]
        return F.pmod(key_hash, F.lit(n_blocks)), bits

    block_col = temp_column_name(first_df, "block")
    words_col = temp_column_name(first_df, "words")
    block, bits = hash_to_block_and_bits([keys_df[name] for name in keys_df.columns])
    words = F.array(*map(F.bit_or, bits)).alias(words_col)
    bloom = materialize(keys_df.groupBy(block.alias(block_col)).agg(words))

    block, bits = hash_to_block_and_bits(keys)
    bit_checks = [
        F.col(words_col)[i].bitwiseAND(bit) != 0 for i, bit in enumerate(bits)
    ]
    might_contain = reduce(and_, bit_checks, block == F.col(block_col))
    bloom = F.broadcast(bloom)
    return [
        (df.join(bloom, might_contain, "semi"), df.join(bloom, might_contain, "anti"))
        for df in dfs
    ]


def filter_by_keys(
    df: DataFrame, keys: Sequence[Column], keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose ``keys`` are (``"semi"``) or are not (``"anti"``) in the materialized ``keys_df``.

    Matching is null-safe. Rows are shuffled only if ``keys_df`` is too large to broadcast, and then
    only the candidates from ``prefilter_by_keys``.
    """
    key_cols = [temp_column_name(df, f"key{i}") for i in range(len(keys))]
    join_condition = [
        key.eqNullSafe(F.col(name)) for key, name in zip(keys, key_cols, strict=True)
    ]
    candidates_df, unmatched_df = prefilter_by_keys(df, keys, keys_df)
    filtered_df = candidates_df.join(
        small_side(keys_df.toDF(*key_cols)), join_condition, how
    )
    return filtered_df.union(unmatched_df) if how == "anti" else filtered_df


def add_row_numbers(
    df: DataFrame, group: str, id_cols: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with zero-based row numbers within each non-null ``group``.

    A hash of ``id_cols`` gives a deterministic pseudo-random order. Its leading bits split each
    group into roughly one bucket per shuffle partition, and each bucket's row numbers are offset by
    the row count of the preceding buckets. No task processes a whole group, and the result does not
    depend on the number of buckets. ``df`` is read twice.
    """
    bucket_col, right_group_col, right_bucket_col, offset_col = (
        temp_column_name(df, base_name)
        for base_name in ("bucket", "their_group", "their_bucket", "before")
    )
    row_hash = F.xxhash64(*id_cols)
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucketed_df = df.withColumn(bucket_col, F.shiftright(row_hash, 64 - bucket_bits))

    cumulative_window = Window.partitionBy(right_group_col).orderBy(right_bucket_col)
    offsets_df = (
        bucketed_df.groupBy(
            F.col(group).alias(right_group_col),
            F.col(bucket_col).alias(right_bucket_col),
        )
        .agg(F.count("*").alias(offset_col))
        .withColumn(
            offset_col, F.sum(offset_col).over(cumulative_window) - F.col(offset_col)
        )
    )
    join_condition = [
        F.col(group) == F.col(right_group_col),
        F.col(bucket_col) == F.col(right_bucket_col),
    ]
    bucket_window = Window.partitionBy(group, bucket_col).orderBy(row_hash, *id_cols)
    return (
        bucketed_df.join(offsets_df, join_condition)
        .withColumn(name, F.col(offset_col) + F.row_number().over(bucket_window) - 1)
        .drop(bucket_col, right_group_col, right_bucket_col, offset_col)
    )
