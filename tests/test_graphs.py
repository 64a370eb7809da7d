"""Compare graph algorithms and nearest-neighbour search with brute-force results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.hashes import xxhash64
from footfall.operators import neighbours
from footfall.operators.neighbours import nearest_neighbours
from footfall.session import materialize
from tests.support import create_df, recorded_stages, collect_sorted_rows, settings

EDGE_SCHEMA = "source BIGINT, target BIGINT, weight BIGINT"


def group_by_label(labelled_df):
    groups = {}
    for node, label in collect_sorted_rows(labelled_df):
        groups.setdefault(label, []).append(node)
    return sorted(groups.values())


def measure_bytes_written(spark, job):
    """Return a job's shuffle and output bytes with many tasks and no broadcast, as on large input."""
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf), recorded_stages(spark) as stages:
        job().write.format("noop").mode("append").save()
    return sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)


def test_neighbour_search_does_not_shuffle_vectors_per_level_and_pair(spark):
    angles = [F.rand(axis) for axis in range(16)]
    angles_df = spark.range(10_000).select("id", F.array(*angles).alias("angles"))
    vector = F.flatten(
        F.transform("angles", lambda x: F.array(F.sin(x) / 4, F.cos(x) / 4))
    )
    vectors_df = angles_df.select("id", vector.cast("array<float>").alias("vector"))
    dataset_bytes = 10_000 * 32 * 4
    assert (
        measure_bytes_written(
            spark, lambda: nearest_neighbours(vectors_df, cell_size=50)
        )
        < 35 * dataset_bytes
    )


def test_numpy_xxhash64_matches_spark(spark):
    ids = [-(2**63), -1, 0, 12345, 2**63 - 1]
    ids_df = create_df(spark, [(row_id,) for row_id in ids], "id BIGINT")
    hashes = xxhash64(np.int32([-3]), np.int64([2**40]), np.int64(ids)).tolist()
    assert collect_sorted_rows(
        ids_df.selectExpr("id", f"xxhash64(-3, {2**40}, id)")
    ) == list(zip(ids, hashes))


def search_with_ground_truth(spark, count, **options):
    """Return search results and exact neighbours for clustered vectors, a third of them identical."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    points = centres[rng.integers(12, size=count)] + rng.normal(size=(count, 16)) / 2
    points[::3] = points[0]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    similarity = np.round(points.astype(np.float64) @ points.astype(np.float64).T, 6)
    np.fill_diagonal(similarity, -np.inf)
    nearest_ids = np.argsort(-similarity, axis=1, kind="stable")[:, : min(5, count - 1)]
    expected = [
        (query_id, rank, neighbour_id, similarity[query_id, neighbour_id])
        for query_id in range(count)
        for rank, neighbour_id in enumerate(nearest_ids[query_id], start=1)
    ]
    vectors_df = create_df(
        spark, list(enumerate(points.tolist())), "id BIGINT, vector ARRAY<FLOAT>"
    )
    return collect_sorted_rows(nearest_neighbours(vectors_df, **options)), expected


@pytest.mark.parametrize("count", [1, 3, 500])
def test_neighbours_within_a_cell_are_exact(spark, count):
    actual, expected = search_with_ground_truth(spark, count)
    assert actual == expected


@pytest.mark.parametrize("count", [400, 4000])
def test_neighbour_search_across_cells_has_high_recall(spark, monkeypatch, count):
    monkeypatch.setattr(neighbours, "_PIVOTS_PER_SPLIT", 16)
    actual, expected = search_with_ground_truth(spark, count, cell_size=200)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    # Duplicate vectors tie, so compare similarities rather than neighbour IDs.
    fifth_best_similarity = {
        query_id: similarity for query_id, _, _, similarity in expected
    }
    misses = [row for row in actual if row[3] < fifth_best_similarity[row[0]]]
    assert len(misses) < 0.02 * len(expected)


def test_splitting_cells_within_or_across_tasks_gives_same_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PIVOTS_PER_SPLIT", 4)
    within_tasks, _ = search_with_ground_truth(spark, 1000, divisions=2, cell_size=30)
    monkeypatch.setattr(neighbours, "_VECTORS_PER_TASK", 200)
    across_tasks, _ = search_with_ground_truth(spark, 1000, divisions=2, cell_size=30)
    assert across_tasks == within_tasks
