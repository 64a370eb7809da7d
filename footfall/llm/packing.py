"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Call ``tokenize_into_pieces`` and ``place_pieces``, then ``assemble_sequences`` to build the
sequences. Token ids are serialized as binary, in little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.bin_plan import PlacementRun, plan_packing, build_placement_runs
from footfall.llm.frames import add_row_numbers, temp_column_name, sanitize_text
from footfall.llm.tokens import load_vocabulary, broadcast_tokenizer
from footfall.llm.words import lengths_to_offsets, offsets_to_parent_indices
from footfall.llm.workers import iter_slices, distribute_package
from footfall.session import materialize

_PIECE_COLUMNS = "piece INT, start BIGINT, length BIGINT, token_ids BINARY"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    eos_token_id: int,
    capacity: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, ``piece``, ``start``, ``length`` and ``token_ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one token.
    Only documents longer than ``capacity`` are split, into full pieces plus a remainder. Duplicate
    rows each produce their own pieces, and null ids are preserved.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    distribute_package(docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    texts = docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECE_COLUMNS)])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            ids, offsets = load_vocabulary(tokenizer_broadcast.value).encode(
                sub_batch["text"]
            )
            ids = np.insert(ids.astype("<u4"), offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            byte_offsets = pa.py_buffer(
                (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
            )
            token_bytes = pa.Array.from_buffers(
                pa.binary(), len(doc_indices), [None, byte_offsets, pa.py_buffer(ids)]
            )
            columns = [
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
                token_bytes,
            ]
            yield pa.record_batch(
                [sub_batch["id"].take(doc_indices), *columns], schema.names
            )

    return texts.mapInArrow(tokenize_and_split, schema).withColumnRenamed("id", doc_id)


def place_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    key_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack pieces into sequences, adding or replacing ``sequence_id`` and ``offset``.

    Dominant sets of pieces are assigned first and the rest are packed by best fit (see
    ``bin_plan``). The plan needs only the length histogram; each piece joins to it on its rank
    among pieces of the same length. Ranks follow a deterministic pseudo-random order of
    ``key_cols``, so the result does not depend on partitioning. Duplicate rows are packed
    separately. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    length = F.col("length")
    # Map invalid lengths to 0 so that at most capacity + 1 rows are collected to the driver.
    histogram = pieces.groupBy(
        F.when(length.between(1, capacity), length).otherwise(0)
    ).count()
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in histogram.collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    # The plan is small: a few patterns per length, each under sqrt(2 * capacity) distinct lengths.
    runs = np.array(build_placement_runs(plan_packing(counts)), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    rank_name = temp_column_name(pieces, "rank")
    run_name = temp_column_name(pieces, "run")
    plan = spark.createDataFrame(pa.table(list(runs.T), PlacementRun._fields))
    plan = F.broadcast(plan.select(F.struct("*").alias(run_name)))

    rank, run = F.col(rank_name), F.col(run_name)
    join_condition = [length == run.length, rank >= run.first_rank, rank < run.end_rank]
    index_in_run = rank - run.first_rank
    placement = {
        "sequence_id": run.first_sequence
        + F.call_function("div", index_in_run, run.copies),
        "offset": run.first_offset + index_in_run % run.copies * length,
    }
    ranked = add_row_numbers(pieces, "length", key_cols, rank_name)
    return (
        ranked.join(plan, join_condition)
        .withColumns(placement)
        .drop(rank_name, run_name)
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and piece ``lengths`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "token_ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.token_ids)
            ).alias("token_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
