"""Skew-resistant running aggregates and lags that stay parallel on hot keys.

A SQL window sorts all of a key's rows in one task. These operators first sample the input to find
skewed keys and the boundaries that split them into evenly sized slices. Each slice becomes its own
window partition, and a few carry-over rows supply the state it needs from preceding slices. The
sample only affects partitioning; results are exact and do not depend on it.

``order`` always names ascending, non-null columns that uniquely identify a row within its key. The
input is read several times, so pass a scan or a cached or materialized DataFrame. Passing a known
``row_count`` saves one of these reads; it is only used to size the sample.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from footfall.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

_HELPER_COLUMNS = ("_slice", "_continued_key", "_carried")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    include_own: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Add a running aggregate per key for each column in ``values``.

    ``agg_func`` must be able to merge its own partial results, as ``F.sum``, ``F.min`` and
    ``F.max`` can. With no keys, the aggregate runs over the entire input.
    """
    sliced, is_split = _assign_slices(df, keys, order, row_count)
    sliced = sliced.withColumns(dict(values))
    if is_split:
        # There is one total per slice boundary, so this window has at most MAX_SLICES rows.
        running_window = Window.partitionBy("_continued_key").orderBy("_slice")
        slice_totals = (
            _filter_continued_keys(sliced)
            .groupBy("_continued_key", *keys, "_slice")
            .agg(*[agg_func(name).alias(name) for name in values])
            .withColumns({name: agg_func(name).over(running_window) for name in values})
        )
        sliced = _carry_into_next_slice(sliced, slice_totals)
    frame = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return _drop_carried_rows(
        sliced.withColumns({name: agg_func(name).over(frame) for name in values})
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    reach: int = 1,
) -> DataFrame:
    """Add ``previous``, an array of ``value`` lagged by 1 to ``reach`` rows within each key.

    An element is null if the key has no row at that offset.
    """
    if not 1 <= reach <= SAMPLES_PER_SLICE:
        raise ValueError(f"reach must be from 1 to {SAMPLES_PER_SLICE}, got {reach}")
    sliced, is_split = _assign_slices(df, keys, order)
    slice_window = Window.partitionBy(*keys, "_slice")
    if is_split:
        # At least SAMPLES_PER_SLICE rows of a key precede each boundary, so one slice back is enough.
        reverse_row_number = F.row_number().over(
            slice_window.orderBy(*[F.desc(name) for name in order])
        )
        tail_rows = _filter_continued_keys(sliced).withColumn(
            "_from_end", reverse_row_number
        )
        tail_rows = tail_rows.filter(F.col("_from_end") <= reach).drop("_from_end")
        sliced = _carry_into_next_slice(sliced, tail_rows)
    lags = [
        F.lag(value, offset).over(slice_window.orderBy(*order))
        for offset in range(1, reach + 1)
    ]
    return _drop_carried_rows(sliced.withColumn("previous", F.array(*lags)))


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    value_col: str,
    *tie_breakers: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add to each left row the minimum ``value_col`` of right rows with an equal or greater ``on``.

    ``right`` has only these two columns. ``tie_breakers`` distinguish left rows with the same
    ``on`` value. ``row_count`` is the combined row count of both inputs.
    """
    tagged_right = right.withColumns(
        {"_is_row": F.lit(0), **{name: F.col(value_col) for name in tie_breakers}}
    )
    combined = left.withColumn("_is_row", F.lit(1)).unionByName(
        tagged_right, allowMissingColumns=True
    )
    with_sort_key = combined.withColumn("_depth", F.bitwise_not(on))
    order = ["_depth", "_is_row", *tie_breakers]
    matched = with_running_aggregate(
        with_sort_key,
        [],
        order,
        F.min,
        {value_col: F.col(value_col)},
        row_count=row_count,
    )
    return matched.filter(F.col("_is_row") == 1).drop("_is_row", "_depth")


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> tuple[DataFrame, bool]:
    """Add each row's ``_slice``, and ``_continued_key`` if its key continues in the next slice.

    Return the DataFrame and whether any key was split.
    """
    key = F.struct(*keys) if keys else F.lit(0)
    sort_key = F.struct(key.alias("_key"), *order)
    sort_keys_df = df.select(sort_key.alias("place"))
    boundaries = _choose_slice_boundaries(
        sort_keys_df, sort_keys_df.count() if row_count is None else row_count
    )
    sliced = df.withColumns({"_carried": F.lit(False), "_slice": F.lit(0)})
    if not boundaries:
        return sliced, False

    # Binary search for the number of boundaries at or before the row, one bit per step. Unlike a
    # loop in a higher-order function, the unrolled steps support code generation.
    slice_id = F.col("_slice")
    sort_key_type = sort_keys_df.schema.toNullable()["place"].dataType
    sliced = sliced.withColumn("_place", sort_key.cast(sort_key_type))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = _array_literal(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], sort_key_type
        )
        in_upper_half = F.get(midpoints, slice_id) <= F.col("_place")
        sliced = sliced.withColumn(
            "_slice", 2 * slice_id + F.when(in_upper_half, 1).otherwise(0)
        )
    # The generator blocks predicate pushdown, which would inline the whole search into filters.
    sliced = sliced.withColumn("_slice", F.explode(F.array(slice_id))).drop("_place")

    boundary_keys = _array_literal(
        [boundary["_key"] for boundary in boundaries], sort_key_type["_key"].dataType
    )
    next_key = F.get(boundary_keys, slice_id)
    return sliced.withColumn("_continued_key", F.when(next_key == key, next_key)), True


def _choose_slice_boundaries(sort_keys_df: DataFrame, row_count: int) -> list[dict]:
    """Return the sorted boundaries at which to split skewed keys, up to about MAX_SLICES."""
    num_slices = min(
        get_shuffle_partitions(sort_keys_df.sparkSession) * SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1))
    sample = sort_keys_df.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list("place")).alias("all")
    )

    def is_boundary(sort_key: Column, index: Column) -> Column:
        slice_start = F.get("all", index - SAMPLES_PER_SLICE)
        return (index % SAMPLES_PER_SLICE == 0) & (
            slice_start["_key"] == sort_key["_key"]
        )

    return json.loads(sample.select(F.to_json(F.filter("all", is_boundary))).first()[0])


def _array_literal(values: list, element_type: DataType) -> Column:
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def _filter_continued_keys(sliced: DataFrame) -> DataFrame:
    return sliced.filter(F.col("_continued_key").isNotNull())


def _carry_into_next_slice(sliced: DataFrame, carry_rows: DataFrame) -> DataFrame:
    """Add ``carry_rows`` to their next slice. Missing order columns become null and sort first."""
    shifted = carry_rows.withColumns(
        {"_slice": F.col("_slice") + 1, "_carried": F.lit(True)}
    )
    return sliced.unionByName(shifted, allowMissingColumns=True)


def _drop_carried_rows(sliced: DataFrame) -> DataFrame:
    return sliced.filter(~F.col("_carried")).drop(*_HELPER_COLUMNS)
