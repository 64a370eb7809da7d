"""Near-duplicate clustering with MinHash LSH, verifying every edge by exact Jaccard similarity.

LSH buckets are never expanded into all their pairs, and bucket sizes are not capped:

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Bucket representatives by band key. The best-connected member of a bucket is its hub, and a hub
   forms a star with the members of all its buckets. Every candidate pair belongs to a star.
3. Split each star into bounded-size blocks and cluster each block together with the hub. This
   fully resolves small stars. It also resolves most of a near-duplicate cluster of any size in
   linear time.
4. Members not connected to their hub may still match a member of another block. Prune those with
   too many shingles that are unique within the star, such as documents that only share a passage.
   This pruning has no false negatives. Compare the rest against every block of their star.
5. Compute connected components from the edges with the large-star/small-star algorithm.

Only band keys are stored for the whole corpus. Shingle sets are recomputed for the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.frames import filter_by_keys, prefilter_by_keys, small_side
from footfall.llm.signatures import MinHash
from footfall.llm.words import lengths_to_offsets
from footfall.llm.workers import map_texts
from footfall.operators.joins import lookup_join
from footfall.session import broadcast_if_small, materialize

BLOCK_SHINGLES = 2**17

# Columns of a document in a tile. ``linked`` is true if it is connected to the hub, ``blocks`` is
# the number of blocks in its star, and ``smallest`` is the minimum shingle set size across them.
_DOCUMENT_COLUMNS = (
    "is_second id linked hub block blocks smallest shingles signature".split()
)


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the document's connected component, and identifies the
    document to keep. Words are split on ASCII whitespace. A text shorter than the shingle size
    yields a single shingle; null and blank texts never match. Non-blank rows with the same id
    share a component. Rows with a null id never match, have a null component and are kept.
    ``block_shingles`` only controls how the work is partitioned.
    """
    # Key by id and text hash; otherwise all texts with the same id would land in the same blocks.
    version_key = F.struct(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("digest"))
    texts = docs.select(version_key.alias("id"), F.col(text).alias("text"))
    sketches = materialize(_compute_sketches(texts, minhash))
    representatives = materialize(
        sketches.filter(F.isnotnull("set_key"))
        .groupBy("set_key", "size")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    )
    text_edges = _links_by_text(texts, representatives, minhash, block_shingles)

    sketches = sketches.withColumn("id", F.col("id.doc"))
    representatives = representatives.withColumn("id", F.col("id.doc"))
    edges = text_edges.union(
        _links_by_id(sketches.filter(F.isnotnull("set_key")), representatives)
    )
    clusters = representatives.join(
        connected_components(edges), F.col("id") == F.col("node"), "left"
    )
    clusters = clusters.select("set_key", F.coalesce("root", "id").alias("root"))
    component_id = F.coalesce("root", "id")
    return lookup_join(sketches, clusters, ["set_key"], "left").select(
        F.col("id").alias(doc_id),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the input rows kept by ``find_near_duplicates``, deduplicated by non-null id."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, minhash, doc_id, text)
        .filter(F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("id"), "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = filter_by_keys(
        docs, [F.col(doc_id)], duplicate_ids.select("id"), "anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(docs, [F.col(doc_id)], repeated_ids, "semi")
    first_row = F.min_by(F.struct("*"), F.struct(text))
    deduplicated = repeated_docs.groupBy(F.col(doc_id).alias("id")).agg(
        first_row.alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's id, shingle set ``size``, 128-bit ``set_key`` and LSH ``bands``.

    ``set_key`` is null for rows with a null id or no words.
    """

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch)
        keys = minhash.band_keys(minhash.signatures(sets))
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * keys.shape[1], keys.ravel()
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "set_key", "bands"])

    return_type = "struct<size: bigint, set_key: binary, bands: array<bigint>>"
    sketch = map_texts(texts.sparkSession, "text", sketch_batch, return_type)
    sketches = texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    can_link = F.isnotnull("id.doc") & (F.col("size") > 0)
    return sketches.withColumn("set_key", F.when(can_link, F.col("set_key")))


def _links_by_text(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return enough verified edges between document ids to connect all similar representatives."""
    assignments = materialize(
        _assign_blocks(
            _build_candidate_stars(representatives), minhash.hashes, block_shingles
        )
    )
    blocks = materialize(_link_within_blocks(texts, assignments, minhash))
    cross_edges = _link_across_blocks(blocks, minhash, block_shingles)
    return (
        blocks.select("id", "root")
        .union(cross_edges)
        .select("id.doc", "root.doc")
        .toDF("id", "root")
    )


def _links_by_id(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct shingle sets to the representative of each set."""
    fingerprint = F.xxhash64("set_key")
    ids = sketches.groupBy("id").agg(
        (F.min(fingerprint) < F.max(fingerprint)).alias("is_mixed")
    )
    versions = lookup_join(sketches, ids.filter("is_mixed"), ["id"]).select(
        "id", "set_key"
    )
    set_roots = representatives.select("set_key", F.col("id").alias("root"))
    return versions.join(set_roots, "set_key").select("id", "root")


def _build_candidate_stars(representatives: DataFrame) -> DataFrame:
    """Return each ``hub`` with the ``id`` and ``size`` of every other member of its buckets."""
    entries = representatives.select("id", "size", F.explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    # Rank by total bucket size: a cluster's source document appears in all of its large buckets.
    hub_score = F.sum("count").over(Window.partitionBy("id"))
    members = materialize(
        lookup_join(entries, shared_buckets, ["bucket"]).withColumn("reach", hub_score)
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "id"))["id"].alias("hub")
    )
    spokes = lookup_join(members, hubs, ["bucket"]).filter(F.col("hub") != F.col("id"))
    return spokes.select("hub", "id", "size").distinct()


def _blocks_needed(n_hashes: int, block_shingles: int) -> Column:
    return F.least(
        F.ceil(F.sum(F.col("size") + n_hashes) / block_shingles), F.count("*")
    )


def _assign_blocks(stars: DataFrame, n_hashes: int, block_shingles: int) -> DataFrame:
    """Hash each member to one ``block`` of its star and replicate the hub to every block."""
    stars = materialize(stars)
    star_stats = stars.groupBy("hub").agg(
        _blocks_needed(n_hashes, block_shingles).alias("blocks"),
        F.min("size").alias("smallest"),
    )
    members = lookup_join(stars, star_stats, ["hub"]).withColumn(
        "block", F.pmod(F.hash("id"), "blocks")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    hubs = star_stats.withColumn("id", F.col("hub")).withColumn("block", block_ids)
    return members.drop("size").unionByName(hubs)


def _link_within_blocks(
    texts: DataFrame, assignments: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute candidate shingle sets and cluster each block, using 8-bit MinHash values."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch)
        columns = [
            pa.ListArray.from_arrays(
                lengths_to_offsets([len(s) for s in sets]), np.concatenate(sets)
            ),
            pa.array(
                map(bytes, minhash.signatures(sets).astype(np.uint8)), pa.binary()
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "signature"])

    return_type = "struct<shingles: array<bigint>, signature: binary>"
    candidates, _ = prefilter_by_keys(
        texts, [F.col("id.doc")], assignments.select("id.doc")
    )
    block_docs = (
        candidates.filter(F.col("text").rlike(r"\S"))
        .join(small_side(assignments), "id")
        .withColumn(
            "set", map_texts(texts.sparkSession, "text", shingle_batch, return_type)
        )
        .select("*", "set.*")
        .withColumns({"is_second": F.lit(False), "linked": F.col("id") == F.col("hub")})
    )
    return _connect_tiles(block_docs, ["hub", "block"], minhash)


def _link_across_blocks(
    blocks: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return edges from members not connected to their hub to other blocks of the same star."""
    members = blocks.filter("blocks > 1 AND id != hub")
    unlinked = materialize(_find_unlinked_candidates(members, minhash.percent))
    # Split a star's unlinked members into block-sized groups and replicate each to every block.
    n_groups = _blocks_needed(minhash.hashes, block_shingles).alias("parties")
    group_counts = broadcast_if_small(unlinked.groupBy("hub").agg(n_groups))
    probe_docs = (
        lookup_join(unlinked, group_counts, ["hub"])
        .withColumn("party", F.pmod(F.hash("id"), "parties"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    target_docs = (
        lookup_join(members, group_counts, ["hub"])
        .withColumn("party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1)))
        .withColumn("is_second", F.lit(True))
    )
    tile_docs = probe_docs.unionByName(target_docs, allowMissingColumns=True)
    return _connect_tiles(tile_docs, ["hub", "block", "party"], minhash).select(
        "id", "root"
    )


def _find_unlinked_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Return unlinked members whose Jaccard upper bound within their star meets the threshold."""
    # Hash both keys to longs, since they are shuffled with every shingle.
    members = members.withColumns(
        {"star": F.xxhash64("hub"), "member": F.xxhash64("id")}
    )
    unique_counts = (
        members.select("star", "member", F.explode("shingles").alias("shingle"))
        .groupBy("star", "shingle")
        .agg(F.count("*").alias("holders"), F.min("member").alias("member"))
        .filter("holders = 1")
        .groupBy("star", "member")
        .agg(F.count("*").alias("private"))
    )
    n_shared = F.col("size") - F.zeroifnull("private")
    min_union_size = F.col("size") + F.greatest("smallest", n_shared) - n_shared
    return (
        members.filter("NOT linked")
        .withColumn("size", F.size("shingles"))
        .join(unique_counts, ["star", "member"], "left")
        .filter(100 * n_shared >= percent * min_union_size)
    )


def _connect_tiles(
    documents: DataFrame, tile_keys: list[str], minhash: MinHash
) -> DataFrame:
    """Cluster each tile and add ``root``, the id of the first document in each component.

    A tile is a group of rows with the same ``tile_keys``. Its probe rows are compared with its
    target rows (``is_second``), or with each other if there are no target rows.
    """

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch[0].flatten())
            is_second, linked, sets, signatures = (
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("is_second", "linked", "shingles", "signature")
            )
            signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(
                len(rows), -1
            )
            roots = np.arange(len(rows))
            for tile in starmap(
                slice, pairwise(lengths_to_offsets(batch[0].value_lengths()))
            ):
                labels = np.where(
                    linked[tile], tile.start + linked[tile].argmax(), roots[tile]
                )
                n_probes = np.count_nonzero(~is_second[tile])
                roots[tile] = minhash.connect(
                    sets[tile], signatures[tile], labels, n_probes
                )
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in _DOCUMENT_COLUMNS},
                    "linked": np.isin(roots, roots[linked]),
                    # Shingle sets are only needed downstream for multi-block stars.
                    "shingles": pc.if_else(
                        pc.greater(rows["blocks"], 1), rows["shingles"], None
                    ),
                    "root": rows["id"].take(roots),
                }
            )

    schema = documents.select(
        *_DOCUMENT_COLUMNS, F.col("id").alias("root")
    ).schema.toNullable()
    tiles = documents.groupBy(*tile_keys).agg(
        F.sort_array(F.collect_set(F.struct(*_DOCUMENT_COLUMNS)))
    )
    return tiles.drop(*tile_keys).mapInArrow(cluster_batches, schema)
