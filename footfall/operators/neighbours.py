"""Approximate nearest neighbour search over unit vectors, without an all-pairs comparison.

Vectors are partitioned into cells around random pivots, and oversized cells are split recursively,
so the cost grows as ``n log n``. Several such trees are built with different pivots, and each vector
is compared with all vectors that share one of its leaf cells. Results are then refined with two-hop
neighbours. A true neighbour is missed if neither step generates it as a candidate.

Vectors dominate the shuffle volume, so they are shuffled as rarely as possible. The initial pivots
are shipped to the tasks, and a cell that fits in one task is split further and searched locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.hashes import xxhash64
from footfall.operators.bundles import (
    PartitionRows,
    matrix_to_list_array,
    buffer_results,
    hash_partition_id,
    apply_per_partition,
)
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import DEFAULT_TOP, top_n
from footfall.session import (
    broadcast_if_small,
    cached,
    materialize,
    get_shuffle_partitions,
    distribute_package,
)

# Similarities are rounded to this many decimals so that ties do not depend on partitioning.
SCORE_DECIMALS = 6

_PIVOTS_PER_SPLIT = 256
# Subcells average a quarter of the size limit, so few of them need another split.
_SUBCELLS_PER_LIMIT = 4
_VECTORS_PER_TASK = 200_000
_MATMUL_BATCH_ROWS = 16_384
# Exceeds the similarity error introduced by rounding and single precision.
_SIMILARITY_TOLERANCE = 1e-5
# A score is a fixed-point similarity, scaled by 10**SCORE_DECIMALS.
_PAIR_SCHEMA = "id BIGINT, home INT, other_id BIGINT, other_home INT, score BIGINT"


def nearest_neighbours(
    vectors_df: DataFrame,
    k: int = DEFAULT_TOP,
    divisions: int = 8,
    cell_size: int = 2048,
    refinements: int = 1,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``vector``.

    Returns ``id``, ``rk``, ``other_id`` and cosine ``similarity``.

    Args:
        divisions: Number of random partition trees. More trees improve recall.
        cell_size: Maximum number of vectors per leaf cell. Larger cells are split again.
        refinements: Number of two-hop refinement passes.
    """
    if k < 1:
        raise ValueError(f"a ranking needs at least one place, got {k}")
    if cell_size <= k:
        raise ValueError(f"a cell must hold more than {k} vectors, got {cell_size}")
    distribute_package(vectors_df.sparkSession)
    with cached(
        vectors_df.select("id", "vector").filter(F.isnotnull("id"))
    ) as input_df:
        num_vectors = input_df.count()
        vectors_df = materialize(
            _with_initial_cells(input_df, num_vectors, divisions, cell_size)
        )
    parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(num_vectors * divisions / _VECTORS_PER_TASK)
    )
    vectors_df = _with_home_partitions(vectors_df, num_partitions)
    members = vectors_df.select(
        "id", "home", "vector", F.explode("cells").alias("cell")
    )
    knn_df = _top_k_pairs(
        _top_k_in_cells(
            _split_oversized_cells(members, cell_size), k, cell_size, num_partitions
        ),
        k,
        num_partitions,
    )
    for _ in range(refinements):
        knn_df = materialize(knn_df)
        candidates_df = _score_two_hop_neighbours(knn_df, vectors_df, k, num_partitions)
        knn_df = _top_k_pairs(knn_df.drop("rk").union(candidates_df), k, num_partitions)
    return knn_df.select(
        "id",
        "rk",
        "other_id",
        (F.col("score") / 10**SCORE_DECIMALS).alias("similarity"),
    )


def _top_k_pairs(pairs_df: DataFrame, k: int, num_partitions: int) -> DataFrame:
    def rank_partition(partition: PartitionRows) -> Iterator[pa.Table]:
        aggregations = [("home", "min"), ("other_home", "min"), ("score", "max")]
        deduped = (
            partition.whole()
            .group_by(["id", "other_id"], use_threads=False)
            .aggregate(aggregations)
        )
        deduped = deduped.select(
            ["id", "home_min", "other_id", "other_home_min", "score_max"]
        )
        deduped = deduped.rename_columns(
            ["id", "home", "other_id", "other_home", "score"]
        )
        sort_keys = [
            ("id", "ascending"),
            ("score", "descending"),
            ("other_id", "ascending"),
        ]
        ranked = deduped.combine_chunks().sort_by(sort_keys)
        ranks = _positions_in_runs(ranked["id"].to_numpy()) + 1
        yield ranked.append_column("rk", [ranks]).filter(ranks <= k)

    return apply_per_partition(
        pairs_df,
        hash_partition_id(num_partitions, "id"),
        num_partitions,
        rank_partition,
        f"{_PAIR_SCHEMA}, rk BIGINT",
    )


def _with_home_partitions(vectors_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``home``, a partition ID that tends to co-locate similar vectors. Affects locality only."""
    vectors_df = vectors_df.withColumn("cell", F.get("cells", 0))
    salt_counts_df = vectors_df.groupBy("cell").agg(
        F.ceil(F.count("*") / _VECTORS_PER_TASK).alias("shares")
    )
    home_partition = hash_partition_id(
        num_partitions, "cell", F.pmod(F.hash("id"), "shares")
    ).alias("home")
    return vectors_df.join(broadcast_if_small(salt_counts_df), "cell").select(
        "id", home_partition, "vector", "cells"
    )


def _score_two_hop_neighbours(
    knn_df: DataFrame, vectors_df: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Score each vector against its one- and two-hop neighbours, emitting pairs in both directions.

    Each path is scored in the home partition of its intermediate vector. Pairs that are already
    known or cannot reach the top ``k`` are pruned.
    """

    def score_partition(partition: PartitionRows) -> Iterator[pa.Table]:
        table = partition.whole().sort_by("id")
        ids = table["id"].to_numpy()
        vectors = _to_vector_matrix(table)
        thresholds = table["bar"].to_numpy()
        is_local = table["home"].to_numpy() == partition.number
        # Row indices of each vector's neighbours, or -1 for those not needed in this partition.
        adjacency = np.full((len(table), k), -1)
        parent_idx = pc.list_parent_indices(table["others"]).to_numpy()
        neighbour_idx = pc.index_in(
            pc.list_flatten(table["others"]), table["id"]
        ).fill_null(-1)
        adjacency[parent_idx, _positions_in_runs(parent_idx)] = neighbour_idx.to_numpy()
        for edges in _split_into_batches(
            np.argwhere((adjacency >= 0) & is_local[adjacency])
        ):
            mid_idx = adjacency[edges[:, 0], edges[:, 1]]
            src_idx = np.repeat(edges[:, 0], k + 1)
            dst_idx = np.c_[mid_idx, adjacency[mid_idx]].ravel()
            is_valid = (dst_idx >= 0) & (ids[src_idx] != ids[dst_idx])
            src_idx = src_idx[is_valid]
            dst_idx = dst_idx[is_valid]
            scores = _score_pairs(vectors, src_idx, dst_idx)
            for left_idx, right_idx in [(src_idx, dst_idx), (dst_idx, src_idx)]:
                is_known = (adjacency[left_idx] == right_idx[:, None]).any(axis=1)
                is_candidate = ~(is_known | (scores < thresholds[left_idx]))
                yield _build_pair_table(
                    table,
                    left_idx[is_candidate],
                    right_idx[is_candidate],
                    scores[is_candidate],
                )

    kth_score = F.min(F.when(F.col("rk") == k, F.col("score"))).alias("bar")
    adjacency_df = knn_df.groupBy("id").agg(
        F.collect_list("other_id").alias("others"), kth_score
    )
    cross_partition_df = knn_df.filter("home != other_home")
    routing_df = cross_partition_df.select("id", "other_home").union(
        cross_partition_df.select("other_id", "home")
    )
    routing_df = routing_df.groupBy("id").agg(
        F.collect_set("other_home").alias("visits")
    )
    target_partitions = F.array_union(F.array("home"), F.coalesce("visits", F.array()))
    replicated_df = vectors_df.join(adjacency_df.hint("merge"), "id").join(
        routing_df.hint("merge"), "id", "left"
    )
    replicated_df = replicated_df.withColumn("part", F.explode(target_partitions)).drop(
        "cells", "visits"
    )
    return apply_per_partition(
        replicated_df, F.col("part"), num_partitions, score_partition, _PAIR_SCHEMA
    )


def _with_initial_cells(
    vectors_df: DataFrame, size: int, divisions: int, cell_size: int
) -> DataFrame:
    """Add ``cells``: the vector's cell ID after the first split of each tree."""
    roots = F.lit(list(range(divisions))).cast("array<long>")
    if size <= cell_size:
        return vectors_df.withColumn("cells", roots)
    candidates_df = vectors_df.select("id", F.explode(roots).alias("cell"))
    candidates_df = candidates_df.withColumn("lot", F.xxhash64(F.lit(0), "cell", "id"))
    num_pivots = _pivot_count(size, cell_size, _PIVOTS_PER_SPLIT)
    pivot_ids_df = (
        top_n(candidates_df, ["cell"], "id", num_pivots, score="lot")
        .drop("rk")
        .distinct()
    )
    all_pivots = (
        vectors_df.join(F.broadcast(pivot_ids_df), "id").toArrow().sort_by("lot")
    )
    pivots_by_root = [
        all_pivots.filter(pc.field("cell") == root)[-num_pivots:]
        for root in range(divisions)
    ]

    def assign_cells(batch: pa.RecordBatch) -> pa.Table:
        ids = batch["id"].to_numpy()
        vectors = _to_vector_matrix(batch)
        cells = [
            _assign_subcells(
                vectors,
                _sampling_hashes(0, root, ids),
                _to_vector_matrix(pivots),
                pivots["lot"].to_numpy(),
            )
            for root, pivots in enumerate(pivots_by_root)
        ]
        return pa.table(batch).append_column(
            "cells", matrix_to_list_array(np.column_stack(cells))
        )

    schema = vectors_df.withColumn("cells", roots).schema.toNullable()
    return vectors_df.mapInArrow(
        lambda batches: buffer_results(map(assign_cells, batches)), schema
    )


def _split_oversized_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Split cells until each fits in one task, and add the resulting tree depth as ``level``."""
    completed_dfs = []
    for level in count(1):
        sizes_df = members.groupBy("cell").agg(F.count("*").alias("size"))
        oversized_df = materialize(
            sizes_df.filter(F.col("size") > max(cell_size, _VECTORS_PER_TASK))
        )
        level_df = members.withColumn("level", F.lit(level))
        if oversized_df.isEmpty():
            break
        completed_dfs.append(lookup_join(level_df, oversized_df, ["cell"], "left_anti"))
        members = materialize(
            _split_cells(lookup_join(members, oversized_df, ["cell"]), cell_size, level)
        )
    return reduce(DataFrame.union, completed_dfs, level_df)


def _split_cells(members: DataFrame, cell_size: int, level: int) -> DataFrame:
    """Assign each vector to its nearest pivot's subcell. Large cells are salted across tasks."""

    def assign_cells(table: pa.Table) -> pa.Table:
        pivots = table.filter(table["is_pivot"]).sort_by("lot")
        member_rows = table.filter(pc.invert(table["is_pivot"]))
        hashes = cells = member_rows["lot"].to_numpy()
        if len(member_rows):
            cells = _assign_subcells(
                _to_vector_matrix(member_rows),
                hashes,
                _to_vector_matrix(pivots),
                pivots["lot"].to_numpy(),
            )
        return member_rows.select(["id", "home", "vector"]).append_column(
            "cell", [cells]
        )

    num_tasks = F.ceil(F.col("size") / _VECTORS_PER_TASK)
    hashed_df = members.withColumn("lot", F.xxhash64(F.lit(level), "cell", "id"))
    pivots_df = (
        top_n(hashed_df, ["cell"], "id", _PIVOTS_PER_SPLIT, score="lot")
        .filter(F.col("rk") <= _SUBCELLS_PER_LIMIT * F.col("size") / cell_size)
        .withColumn("task", F.explode(F.sequence(F.lit(0), num_tasks - 1)))
    )
    combined_df = hashed_df.withColumn(
        "task", F.pmod(F.hash("id"), num_tasks)
    ).unionByName(pivots_df, True)
    combined_df = combined_df.withColumn("is_pivot", F.isnotnull("rk"))
    # Groups are small in bytes but CPU-intensive, so their partitions must not be coalesced.
    repartitioned_df = combined_df.repartition(
        get_shuffle_partitions(combined_df.sparkSession), "cell", "task"
    )
    schema = members.drop("size").schema.toNullable()
    return repartitioned_df.groupBy("cell", "task").applyInArrow(assign_cells, schema)


def _top_k_in_cells(
    members: DataFrame, k: int, cell_size: int, num_partitions: int
) -> DataFrame:
    """Split cells down to ``cell_size`` and find each vector's ``k`` nearest neighbours per cell."""
    max_pivots = _PIVOTS_PER_SPLIT

    def search_partition(partition: PartitionRows) -> Iterator[pa.Table]:
        table = partition.whole().sort_by("id")
        ids = table["id"].to_numpy()
        vectors = _to_vector_matrix(table)
        levels = table["level"].to_numpy()
        stack = [
            (cell, idx, levels[idx[0]])
            for cell, idx in _iter_group_indices(table["cell"].to_numpy())
        ]
        while stack:
            cell, member_idx, level = stack.pop()
            if len(member_idx) <= cell_size:
                left_idx, right_idx, scores = _find_nearest_pairs(
                    vectors[member_idx], k
                )
                yield _build_pair_table(
                    table, member_idx[left_idx], member_idx[right_idx], scores
                )
                continue
            hashes = _sampling_hashes(level, cell, ids[member_idx])
            pivot_idx = np.argsort(hashes)[
                -_pivot_count(len(member_idx), cell_size, max_pivots) :
            ]
            cells = _assign_subcells(
                vectors[member_idx],
                hashes,
                vectors[member_idx[pivot_idx]],
                hashes[pivot_idx],
            )
            stack += [
                (subcell, member_idx[idx], level + 1)
                for subcell, idx in _iter_group_indices(cells)
            ]

    pairs_df = apply_per_partition(
        members,
        hash_partition_id(num_partitions, "cell"),
        num_partitions,
        search_partition,
        _PAIR_SCHEMA,
    )
    return pairs_df.filter("id != other_id")


def _find_nearest_pairs(
    vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest pairs by shortlisting in single precision and rescoring in double precision."""
    # Keep one extra result because each vector also matches itself.
    similarities = vectors @ vectors.T
    limit = min(k + 1, len(vectors))
    # Each of the ``limit`` column groups has a match at or above this threshold, avoiding a full sort.
    thresholds = np.min(
        [group.max(axis=1) for group in np.array_split(similarities, limit, axis=1)],
        axis=0,
    )
    row_idx, col_idx = np.divmod(
        np.flatnonzero(similarities >= thresholds[:, None] - _SIMILARITY_TOLERANCE),
        len(vectors),
    )
    scores = _score_pairs(vectors, row_idx, col_idx)
    top_idx = np.lexsort((col_idx, -scores, row_idx))[
        _positions_in_runs(row_idx) < limit
    ]
    return row_idx[top_idx], col_idx[top_idx], scores[top_idx]


def _assign_subcells(
    vectors: np.ndarray,
    hashes: np.ndarray,
    pivots: np.ndarray,
    pivot_hashes: np.ndarray,
) -> np.ndarray:
    """Return each vector's subcell ID, which is the sampling hash of its nearest pivot."""
    assignments = []
    for batch_idx in _split_into_batches(np.arange(len(vectors))):
        similarities = vectors[batch_idx] @ pivots.T
        # Spread duplicate vectors across tied pivots by hash, or their cell would never shrink.
        is_tied = ~(
            similarities
            < similarities.max(axis=1, keepdims=True) - _SIMILARITY_TOLERANCE
        )
        tie_counts = is_tied.sum(axis=1)
        assignments.append(
            np.flatnonzero(is_tied)[
                tie_counts.cumsum() - tie_counts + hashes[batch_idx] % tie_counts
            ]
            % len(pivots)
        )
    return pivot_hashes[np.concatenate(assignments)]


def _pivot_count(size: int, cell_size: int, max_pivots: int) -> int:
    return min(max_pivots, _SUBCELLS_PER_LIMIT * size // cell_size)


def _sampling_hashes(level: int, cell: int, ids: np.ndarray) -> np.ndarray:
    """Compute the same sampling hashes as Spark, so local and distributed splits agree."""
    return xxhash64(np.int32([level]), np.int64([cell]), ids)


def _score_pairs(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    dot_products = [
        np.einsum(
            "ij,ij->i",
            vectors[left_idx[batch_idx]],
            vectors[right_idx[batch_idx]],
            dtype=float,
        )
        for batch_idx in _split_into_batches(np.arange(len(left_idx)))
    ]
    return np.rint(np.concatenate(dot_products) * 10**SCORE_DECIMALS).astype(np.int64)


def _build_pair_table(
    table: pa.Table, left_idx: np.ndarray, right_idx: np.ndarray, scores: np.ndarray
) -> pa.Table:
    pair_cols = [
        table[name].take(idx)
        for idx in (left_idx, right_idx)
        for name in ("id", "home")
    ]
    return pa.table(
        [*pair_cols, scores], ["id", "home", "other_id", "other_home", "score"]
    )


def _to_vector_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)


def _iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct keys and their row indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(order, starts[1:]))


def _positions_in_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _MATMUL_BATCH_ROWS + 1)
