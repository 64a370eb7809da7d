"""Text likelihood scoring with materialized language models of any size.

A text's log-likelihood is a sum of terms from the model table. The most frequent terms that fit in
worker memory are distributed to the executors as files and summed without a shuffle. Any remaining
terms are added with a join, after prefiltering each text's terms to the few that may match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    temp_column_name,
    prefilter_each_by_keys,
    small_side,
    sanitize_text,
)
from footfall.llm.kneser_ney import (
    CLASSES,
    TERMS_PER_BIGRAM,
    ClassLanguageModels,
    bigram_keys,
    term_keys,
)
from footfall.llm.workers import map_texts, iter_slices, distribute_package
from footfall.operators.joins import lookup_join
from footfall.session import default_settings, materialize

MAX_WORKER_BYTES = 128 << 20

_TERM_BYTES = 16
_JOINED_TERMS_PER_PASS, _MAX_PASSES = 2_000_000, 4


@dataclass(frozen=True)
class LikelihoodScorer:
    """Scores texts with ``models``, split into executor-local ``files`` and an optional ``rest`` table."""

    models: ClassLanguageModels
    files: tuple[str, ...]
    rest: DataFrame | None

    @classmethod
    def of(
        cls, models: ClassLanguageModels, max_worker_bytes: int = MAX_WORKER_BYTES
    ) -> LikelihoodScorer:
        """Create a scorer, sending up to ``max_worker_bytes`` of the most frequent terms to executors."""
        cached_terms, uncached_terms = _split_terms_by_frequency(
            models, max_worker_bytes // _TERM_BYTES
        )
        paths = cached_terms.inputFiles()
        for path in paths:
            cached_terms.sparkSession.sparkContext.addFile(path)
        return cls(
            models, tuple(path.rpartition("/")[2] for path in paths), uncached_terms
        )

    def add_likelihoods(self, docs: DataFrame, text: str, output: str) -> DataFrame:
        """Add an ``output`` struct with the text's mean log-likelihood per bigram for each class."""
        if self.rest is None:
            scored_docs = docs.withColumn(
                output, _score_in_workers(docs, text, self.files)
            )
        else:
            scored_docs = _score_by_join(docs, text, self.files, self.rest, output)
        scores = F.col(output)
        unknown_log_probs = self.models.unknown
        return scored_docs.withColumn(
            output,
            F.struct(
                *[
                    (scores[name] + unknown_log_probs[name]).alias(name)
                    for name in CLASSES
                ]
            ),
        )


def _split_terms_by_frequency(
    models: ClassLanguageModels, capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to ``capacity`` of the most frequent terms and any remainder, both materialized."""
    # n occurrences yield at most sqrt(2 n) distinct counts, so the histogram is safe to collect.
    for frequency, n_terms in sorted(
        models.counted.groupBy("seen").count().collect(), reverse=True
    ):
        capacity -= n_terms
        if capacity < 0:
            is_frequent = F.col("seen") > frequency
            frequent_terms = models.counted.filter(is_frequent)
            rare_terms = models.counted.filter(~is_frequent)
            return materialize(frequent_terms.drop("seen")), materialize(
                rare_terms.drop("seen")
            )
    return models.terms, None


@lru_cache(maxsize=1)
def _load_terms(files: tuple[str, ...]) -> list[np.ndarray]:
    """Load the sorted keys and per-class term values, cached across tasks in a Python worker."""

    def read_column(name: str, sentinel: np.generic) -> np.ndarray:
        readers = (pq.ParquetFile(SparkFiles.get(file)) for file in files)
        values = [
            reader.read([name], use_threads=False)[name].to_numpy()
            for reader in readers
        ]
        return np.concatenate([[sentinel], *values])

    # A sentinel key that never matches avoids special-casing an empty table.
    keys = read_column("key", np.int64(-1))
    order = np.argsort(keys)
    terms = [
        keys[order],
        *[read_column(name, np.float32(0))[order] for name in CLASSES],
    ]
    pa.default_memory_pool().release_unused()
    return terms


def _sum_cached_terms(
    keys: np.ndarray, offsets: np.ndarray, files: tuple[str, ...]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's per-class sum of cached terms and a mask of the ``keys`` found in the cache."""
    cached_keys, *class_terms = _load_terms(files)
    encoded = pa.array(keys).dictionary_encode()
    unique_keys = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    # Search in ascending key order for CPU cache locality.
    order = np.argsort(unique_keys)
    positions = np.empty(len(unique_keys), np.intp)
    positions[order] = np.searchsorted(cached_keys[:-1], unique_keys[order])
    is_cached = cached_keys[positions] == unique_keys
    starts = TERMS_PER_BIGRAM * offsets[:-1]
    sums = [
        np.add.reduceat(
            np.where(is_cached, terms[positions], 0)[codes], starts, dtype=np.float64
        )
        for terms in class_terms
    ]
    return sums, is_cached[codes]


def _score_in_workers(docs: DataFrame, text: str, files: tuple[str, ...]) -> Column:
    """Sum each text's terms from the worker cache and divide by its bigram count."""

    def score_batch(texts: pa.Array) -> pa.Array:
        bigrams, offsets = bigram_keys(texts)
        sums, _ = _sum_cached_terms(term_keys(bigrams).ravel(), offsets, files)
        return pa.StructArray.from_arrays(
            [total / np.diff(offsets) for total in sums], CLASSES
        )

    return map_texts(
        docs.sparkSession, text, score_batch, "struct<ordinary: double, toxic: double>"
    )


def _score_by_join(
    docs: DataFrame,
    text: str,
    files: tuple[str, ...],
    uncached_terms: DataFrame,
    output: str,
) -> DataFrame:
    """Add ``output`` with each text's mean score per bigram, using ``files`` and ``uncached_terms``.

    If ``uncached_terms`` is large, the texts are joined one hash bucket at a time, so only that
    bucket's shuffle files are on disk. The scores are computed eagerly and materialized.
    """
    spark = docs.sparkSession
    digest_col = temp_column_name(docs, "digest")
    clean_text = sanitize_text(text)
    distribute_package(spark)
    docs = docs.withColumn(digest_col, F.unhex(F.md5(clean_text)))
    texts = docs.select(F.col(digest_col).alias("digest"), clean_text.alias("text"))
    n_passes = min(uncached_terms.count() // _JOINED_TERMS_PER_PASS + 1, _MAX_PASSES)
    buckets = [
        texts.filter(F.crc32("text") % n_passes == i).mapInArrow(
            partial(_sums_and_missing_terms, files),
            "digest BINARY, key BIGINT, count BIGINT, held STRUCT<ordinary: DOUBLE, toxic: DOUBLE>",
        )
        for i in range(n_passes)
    ]
    # Partial-sum rows have negative keys, which are clamped to -1 so they all pass the prefilter.
    filter_keys = uncached_terms.select("key").union(
        spark.range(-1, 0, numPartitions=1)
    )
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        prefiltered = prefilter_each_by_keys(
            buckets, [F.greatest("key", F.lit(-1))], filter_keys
        )
        uncached_terms = small_side(uncached_terms)
        scores = [
            materialize(_merge_partial_sums(candidates, uncached_terms))
            for candidates, _ in prefiltered
        ]
    scores = reduce(DataFrame.union, scores).toDF(digest_col, output)
    return lookup_join(docs, scores, [digest_col], "left").drop(digest_col)


def _merge_partial_sums(partials: DataFrame, uncached_terms: DataFrame) -> DataFrame:
    """Aggregate ``_sums_and_missing_terms`` rows into ``sums`` per ``digest``, divided by bigram count."""
    count, cached_sums = F.col("count"), F.col("held")
    # Duplicate texts scale the numerator and denominator equally, so no deduplication is needed.
    n_bigrams = F.sum(F.when(cached_sums.isNotNull(), count))
    mean_scores = [
        (
            F.sum(F.coalesce(cached_sums[name], count * F.col(name).cast("double")))
            / n_bigrams
        ).alias(name)
        for name in CLASSES
    ]
    joined = lookup_join(partials, uncached_terms, ["key"], "left")
    return joined.groupBy("digest").agg(F.struct(*mean_scores).alias("sums"))


def _sums_and_missing_terms(
    files: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums and cache misses for each text, identified by its ``digest``.

    One row holds the text's bigram ``count`` and the sums of its cached terms in ``held``. Each
    remaining row holds the ``key`` and occurrence ``count`` of a term missing from the worker cache.
    """
    names = ["digest", "key", "count", "held"]
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        bigrams, offsets = bigram_keys(chunk["text"])
        keys = term_keys(bigrams).ravel()
        sums, is_cached = _sum_cached_terms(keys, offsets, files)
        cached_sums = pa.StructArray.from_arrays(sums, CLASSES)
        # Negative keys match no term. Salt them to avoid skewing the join onto one task.
        salted_keys = -1 - np.arange(len(chunk))
        yield pa.record_batch(
            [chunk["digest"], salted_keys, np.diff(offsets), cached_sums], names
        )

        positions = np.flatnonzero(~is_cached)
        text_idx = (
            np.searchsorted(TERMS_PER_BIGRAM * offsets, positions, side="right") - 1
        )
        missing = pa.table({"owner": text_idx, "key": keys[positions]})
        counts = missing.group_by(["owner", "key"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        columns = [
            chunk["digest"].take(counts["owner"].to_numpy()),
            counts["key"],
            counts["count_all"],
        ]
        yield from pa.table(
            [*columns, pa.nulls(len(counts), cached_sums.type)], names
        ).to_batches()
