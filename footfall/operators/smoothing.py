"""Iterative weighted averaging of neighbour vectors, with shuffle size linear in the graph size.

Joining edges with vectors shuffles the edges on every iteration, plus a node's partial sum from
each task that has one of its edges, so the cost per node grows with the graph. Instead, edges are
partitioned once by target into a few *bands*, and vectors by axis into *slabs* of a few axes. Each
task holds one slab and streams one band against it, producing complete sums for those axes and
targets. An iteration therefore shuffles every vector twice, into slabs and back. The trade-off is
that each band is read once per slab, and each slab once per band.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.operators.bundles import (
    PartitionRows,
    matrix_to_list_array,
    bundle,
    coalesce_tables,
    pack,
    hash_partition_id,
    apply_per_partition,
    unpack,
)

BYTES_PER_SLAB = 256 << 20
EDGES_PER_STRIPE = 2_000_000
NODES_PER_STRIPE = 65_536

# A piece holds one axis group of a stripe's node vectors, serialized in axis-major order.
_PIECE_SCHEMA = "stripe INT, first_axis INT, values BINARY"


@dataclass(frozen=True)
class _PartitionGrid:
    """Partition layout: nodes hash into stripes; stripes map to bands and axes to groups round-robin.

    A slab holds one axis group. Multiple layers, each with a subset of the stripes, are used only
    when a single axis is too large for one slab.
    """

    dimensions: int
    axis_groups: int
    layers: int
    bands: int
    stripes: int


def smooth_vectors(
    edges: DataFrame,
    initializer: Callable[[Column, Column], Column],
    dimensions: int,
    iterations: int,
) -> DataFrame:
    """Iteratively set each ``node``'s ``vector`` to the normalised sum over itself and its sources.

    An edge's coefficient is ``weight ** 2`` over the geometric mean of its endpoints' degrees, and
    each node has a self-loop with its largest edge coefficient. ``initializer`` returns the initial
    value for an axis index and a node. Every edge must be listed in both directions. ``edges`` is
    read twice, so it should be materialized.
    """
    grid = _choose_grid(edges, dimensions)
    node_type = edges.schema["source"].dataType.simpleString()
    tiles, nodes = _build_edge_tiles(edges, grid, node_type)

    def group_by_stripe(pieces: DataFrame) -> GroupedData:
        return pieces.repartitionById(grid.stripes, "stripe").groupBy("stripe")

    def normalise_pieces(pieces: pa.Table) -> pa.Table:
        unit_vectors = _sum_and_normalise(pieces, grid)
        stripe = pieces["stripe"][0].as_py()
        num_groups = grid.axis_groups
        return pa.concat_tables(
            _encode_piece(stripe, i, unit_vectors[i::num_groups])
            for i in range(num_groups)
        )

    def assemble_vectors(pieces: pa.Table) -> pa.Table:
        node_ids = pc.list_flatten(pieces["nodes"])
        unit_vectors = _sum_and_normalise(
            pieces.filter(pieces["nodes"].is_null()), grid
        ).T[: len(node_ids)]
        return pa.table(
            {
                "node": node_ids,
                "vector": matrix_to_list_array(unit_vectors.astype(np.float32)),
            }
        )

    first_axis = F.explode(F.lit(list(range(grid.axis_groups))))
    axes = F.sequence("first_axis", F.lit(dimensions - 1), F.lit(grid.axis_groups))
    initial_values = F.transform(
        axes, lambda axis: F.transform("nodes", lambda node: initializer(axis, node))
    )
    sums = slabs = _repartition_by_slab(
        nodes.withColumn("first_axis", first_axis), grid
    ).select("stripe", "first_axis", F.flatten(initial_values).alias("values"))
    for _ in range(iterations):
        # This join pairs up the existing partitions, so neither side is shuffled again.
        joined = tiles.join(slabs.hint("shuffle_replicate_nl"), "stripe")
        sums = joined.mapInArrow(
            lambda batches: _aggregate_messages(batches, grid), _PIECE_SCHEMA
        )
        slabs = _repartition_by_slab(
            group_by_stripe(sums).applyInArrow(normalise_pieces, _PIECE_SCHEMA), grid
        )
    grouped = group_by_stripe(sums.unionByName(nodes, allowMissingColumns=True))
    return grouped.applyInArrow(
        assemble_vectors, f"node {node_type}, vector ARRAY<FLOAT>"
    )


def _choose_grid(edges: DataFrame, dimensions: int) -> _PartitionGrid:
    edge_count, node_count = edges.agg(
        F.count("*"), F.approx_count_distinct("source")
    ).first()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_bands = math.isqrt(parallelism) + 1
    num_slabs = max(num_bands, math.ceil(8 * dimensions * node_count / BYTES_PER_SLAB))
    min_stripes = max(
        parallelism, edge_count / EDGES_PER_STRIPE, node_count / NODES_PER_STRIPE
    )
    num_groups = min(num_slabs, dimensions)
    num_layers = math.ceil(num_slabs / dimensions)
    return _PartitionGrid(
        dimensions,
        num_groups,
        num_layers,
        num_bands,
        num_bands * math.ceil(min_stripes / num_bands),
    )


def _repartition_by_slab(pieces: DataFrame, grid: _PartitionGrid) -> DataFrame:
    slab_id = F.col("first_axis") * grid.layers + F.col("stripe") % grid.layers
    return pieces.repartitionById(grid.axis_groups * grid.layers, slab_id)


def _build_edge_tiles(
    edges: DataFrame, grid: _PartitionGrid, node_type: str
) -> tuple[DataFrame, DataFrame]:
    """Return edges bundled by source ``stripe`` and target band (``part``), and ``nodes`` per stripe.

    Sources are indexed within their stripe, and targets within their band, whose stripes are
    interleaved. The coefficients omit the target's degree because normalisation cancels it out.
    """

    def index_targets(stripe: PartitionRows) -> Iterator[pa.Table]:
        nodes, degrees = _weighted_degrees(stripe, "target")
        for batch in stripe:
            local_index = (
                pc.index_in(batch["target"], nodes).to_numpy().astype(np.int64)
            )
            target = local_index * grid.stripes + stripe.number
            columns = [batch["source"], target, degrees[local_index], batch["weight"]]
            yield pa.table(columns, ["source", "target", "target_degree", "weight"])

    def compute_coefficients(
        stripe: PartitionRows, nodes: pa.Array, degrees: np.ndarray
    ) -> Iterator[tuple]:
        self_weights = np.zeros(len(nodes))
        node_indices = np.arange(len(nodes))
        for batch in stripe:
            source = pc.index_in(batch["source"], nodes).to_numpy()
            squared_weights = batch["weight"].to_numpy() ** 2
            np.maximum.at(
                self_weights,
                source,
                squared_weights / np.sqrt(batch["target_degree"].to_numpy()),
            )
            yield source, batch["target"].to_numpy(), squared_weights / np.sqrt(
                degrees[source]
            )
        # Without a self-loop, a node with one neighbour would just swap vectors with it.
        yield node_indices.astype(
            np.int32
        ), node_indices * grid.stripes + stripe.number, self_weights

    def split_into_tiles(stripe: PartitionRows) -> Iterator[pa.Table]:
        nodes, degrees = _weighted_degrees(stripe, "source")
        node_list = pa.ListArray.from_arrays([0, len(nodes)], nodes)
        column_names = ["stripe", "part", "bundle", "nodes"]
        null_columns = [pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary())]
        yield pa.table(
            [np.int32([stripe.number]), *null_columns, node_list], column_names
        )
        for batch in coalesce_tables(
            pa.table(
                [source, *divmod(target, grid.bands), coefficient],
                ["from", "to", "part", "pull"],
            )
            for source, target, coefficient in compute_coefficients(
                stripe, nodes, degrees
            )
        ):
            tiles = bundle(batch)
            stripe_ids = np.full(len(tiles), stripe.number, np.int32)
            yield pa.table(
                [stripe_ids, *tiles.columns, pa.nulls(len(tiles), node_list.type)],
                column_names,
            )

    def apply_per_stripe(
        df: DataFrame, endpoint: str, func: Callable, schema: str
    ) -> DataFrame:
        return apply_per_partition(
            df, hash_partition_id(grid.stripes, endpoint), grid.stripes, func, schema
        )

    schema = f"source {node_type}, target BIGINT, target_degree DOUBLE, weight DOUBLE"
    edges = edges.select("target", "source", F.col("weight").cast("double"))
    indexed_edges = apply_per_stripe(edges, "target", index_targets, schema)
    schema = f"stripe INT, part INT, bundle BINARY, nodes ARRAY<{node_type}>"
    tiles_and_nodes = apply_per_stripe(
        indexed_edges, "source", split_into_tiles, schema
    )
    tiles = (
        tiles_and_nodes.filter(F.isnull("nodes"))
        .drop("nodes")
        .repartitionById(grid.bands, "part")
    )
    nodes = tiles_and_nodes.filter(F.isnotnull("nodes")).select("stripe", "nodes")
    # Spark reuses exchanges, so a shuffle is computed once however often a query reads it.
    return tiles, nodes.repartitionById(grid.stripes, "stripe")


def _weighted_degrees(
    stripe: PartitionRows, endpoint: str
) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct nodes in the ``endpoint`` column and their weighted degrees."""

    def sum_weights(edges: pa.Table) -> pa.Table:
        summed = edges.group_by(endpoint, use_threads=False).aggregate(
            [("weight", "sum")]
        )
        return pa.table({endpoint: summed[endpoint], "weight": summed["weight_sum"]})

    degrees = sum_weights(pa.concat_tables(map(sum_weights, stripe))).sort_by(endpoint)
    return degrees[endpoint].combine_chunks(), degrees["weight"].to_numpy()


def _aggregate_messages(
    batches: Iterator[pa.RecordBatch], grid: _PartitionGrid
) -> Iterator[pa.RecordBatch]:
    """Sum the weighted source vectors per target, yielding one piece per stripe and axis group."""
    sums = {}
    stripes_per_band = grid.stripes // grid.bands
    for batch in batches:
        keys = zip(batch["part"].to_pylist(), batch["first_axis"].to_pylist())
        for (band, first_axis), tile, piece in zip(
            keys, batch["bundle"], batch["values"]
        ):
            source, target, coefficient = (
                column.to_numpy() for column in unpack(tile).columns
            )
            num_axes = len(range(first_axis, grid.dimensions, grid.axis_groups))
            totals = sums.get((band, first_axis), np.zeros((num_axes, 0)))
            if (
                padding := (target.max() // stripes_per_band + 1) * stripes_per_band
                - totals.shape[1]
            ) > 0:
                totals = sums[band, first_axis] = np.pad(totals, [(0, 0), (0, padding)])
            for axis_totals, axis_values in zip(totals, _decode_piece(piece, num_axes)):
                np.add.at(axis_totals, target, coefficient * axis_values[source])
    for (band, first_axis), totals in sums.items():
        for offset in range(stripes_per_band):
            stripe = offset * grid.bands + band
            yield from _encode_piece(
                stripe, first_axis, totals[:, offset::stripes_per_band]
            ).to_batches()


def _encode_piece(stripe: int, first_axis: int, matrix: np.ndarray) -> pa.Table:
    values = pack(pa.table({"values": matrix_to_list_array(matrix.reshape(1, -1))}))
    columns = [np.int32([stripe]), np.int32([first_axis]), [values]]
    return pa.table(columns, ["stripe", "first_axis", "values"])


def _decode_piece(values: pa.Scalar, num_axes: int) -> np.ndarray:
    """Decode a piece to one row per axis. Initial values are never shuffled, so are not packed."""
    value_list = (
        values if isinstance(values, pa.ListScalar) else unpack(values)["values"][0]
    )
    return value_list.values.to_numpy().reshape(num_axes, -1)


def _sum_and_normalise(pieces: pa.Table, grid: _PartitionGrid) -> np.ndarray:
    """Sum a stripe's pieces into one L2-normalised column per node. Zero padding may follow."""
    total = np.zeros((grid.dimensions, 0))
    for first_axis, piece in zip(pieces["first_axis"].to_pylist(), pieces["values"]):
        axes = np.arange(first_axis, grid.dimensions, grid.axis_groups)
        values = _decode_piece(piece, len(axes))
        if (padding := values.shape[1] - total.shape[1]) > 0:
            total = np.pad(total, [(0, 0), (0, padding)])
        total[axes, : values.shape[1]] += values
    norms = np.linalg.norm(total, axis=0)
    return total / np.where(norms > 0, norms, 1)
