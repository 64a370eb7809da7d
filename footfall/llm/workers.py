"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from footfall.llm.frames import sanitize_text
from footfall.session import distribute_package

SLICE_BYTES = 2 << 20


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most SLICE_BYTES plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end)
    # Python workers are reused across tasks, so Arrow's pool would otherwise retain its peak memory.
    pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, passing it size-bounded slices of non-null texts."""
    distribute_package(spark)

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_slices(texts)])

    return map_batch(sanitize_text(text))
