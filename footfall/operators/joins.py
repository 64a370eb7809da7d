"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import broadcast_if_small


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed keys across tasks. This requires both sides to come directly from a shuffle, which is not
    the case for a table just aggregated by the join keys. Null-safe equality hashes the keys
    differently, forcing the required shuffle on the lookup side.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_to_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``stored_df`` to the batch's keys. A small batch avoids shuffling unmatched rows."""
    return lookup_join(
        stored_df,
        broadcast_if_small(batch_df.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
