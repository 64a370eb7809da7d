"""Toxicity scoring from the log-likelihood ratio of a toxic and a non-toxic language model.

Spark counts the bigrams of all labelled documents. The two models include every word and bigram
that occurs more than once, with no limit on vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.fitting import minimize, sigmoid
from footfall.llm.frames import (
    MAX_BROADCAST_KEYS,
    SHUFFLE_CLEANUP_CONF,
    temp_column_name,
    prefilter_by_keys,
    small_side,
    sanitize_text,
)
from footfall.llm.kneser_ney import (
    CLASSES,
    MIN_COUNT,
    WORD_BITS,
    WORD_MASK,
    bigram_keys,
    fit_language_models,
)
from footfall.llm.likelihoods import MAX_WORKER_BYTES, LikelihoodScorer
from footfall.llm.workers import iter_slices, distribute_package
from footfall.session import (
    default_settings,
    delete_materialized,
    materialize,
    get_shuffle_partitions,
)

_CALIBRATION_DECIMALS = 3
_TEXT_BYTES_PER_PASS, _MAX_PASSES = 128 << 20, 4
# Roughly 100,000 words, so a task can sort its rows in a few megabytes.
_TEXT_BYTES_PER_TASK = 768 << 10
# An n-gram is a hot key if it would fill this fraction of a task, given an approximate word length.
_BUSY_SHARE, _WORD_BYTES = 0.25, 8
_LAYOUT_SAMPLE, _MAX_BUSY = 0.01, 50_000
_COUNT_COLUMNS = (*CLASSES, *[f"{name}_contexts" for name in CLASSES])


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the linear calibration from their log ratio to log-odds."""

    languages: LikelihoodScorer
    slope: float
    intercept: float


@dataclass(frozen=True)
class _VocabularyShard:
    """One of ``total`` vocabulary shards. A bigram belongs to the shard of its second word."""

    number: int
    total: int

    def holds(self, bigrams: np.ndarray) -> np.ndarray:
        return (bigrams & WORD_MASK) % self.total == self.number


@dataclass(frozen=True)
class _PartitionLayout:
    """Skew-aware partitioning of bigrams across the ``tasks`` that count them.

    Bigrams are partitioned by their second word. If that word is a hot key, they are salted by
    their first word. A bigram that is itself a hot key is salted by its predecessor.
    """

    tasks: int
    busy_words: tuple[int, ...]
    busy_bigrams: tuple[int, ...]

    def parts_of(self, bigrams: np.ndarray, predecessors: np.ndarray) -> np.ndarray:
        has_hot_word = np.isin(bigrams & WORD_MASK, self.busy_words)
        word_salt = np.where(has_hot_word, (bigrams >> WORD_BITS) % self.tasks, 0)
        bigram_salt = self.tasks + predecessors % self.tasks
        return np.where(np.isin(bigrams, self.busy_bigrams), bigram_salt, word_salt)

    def is_split(self, part: Column) -> Column:
        return part >= self.tasks


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    doc_id: str = "doc_id",
    text: str = "text",
    discount: float = 0.75,
    max_worker_bytes: int = MAX_WORKER_BYTES,
) -> ToxicityModel:
    """Fit a model on every document that ``labels`` marks as toxic (1) or non-toxic (0).

    Model entries beyond ``max_worker_bytes`` are applied with a join, which gives the same scores.
    Null ids and null labels are ignored, and a document with both labels counts as toxic. With only
    one class, all texts get the same score; with no training data, they score 0.5.
    """
    if not 0 < discount < 1:
        raise ValueError(f"discount must lie between 0 and 1, got {discount}")
    doc_labels = materialize(
        labels.groupBy(F.col(doc_id).alias("id"))
        .agg(F.max(F.col(label).cast("boolean")).alias("is_toxic"))
        .dropna()
    )
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    docs, _ = prefilter_by_keys(docs, [F.col("id")], doc_labels.select("id"))
    examples = docs.join(small_side(doc_labels), "id")
    # The examples are read several times, so materialize a shuffle join to avoid repeating it.
    needs_shuffle = doc_labels.count() > MAX_BROADCAST_KEYS

    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        if needs_shuffle:
            examples = materialize(examples)
        scorer = LikelihoodScorer.of(
            fit_language_models(_count_ngrams(examples), discount), max_worker_bytes
        )
        slope, intercept = _calibrate(examples, scorer)
    if needs_shuffle:
        delete_materialized(examples)
    return ToxicityModel(scorer, slope, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace ``log_ratio`` and ``score``.

    ``log_ratio`` is the toxic minus the non-toxic log-likelihood per bigram, and ``score`` is the
    calibrated probability that the text is toxic. A null text or one without words is scored on
    the single bigram formed by the start and end markers.
    """
    scored = _with_log_ratio(docs, model.languages, text)
    log_odds = model.slope * F.col("log_ratio") + model.intercept
    return scored.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _with_log_ratio(docs: DataFrame, scorer: LikelihoodScorer, text: str) -> DataFrame:
    temp_col = temp_column_name(docs, "likelihoods")
    ratio = F.col(temp_col).toxic - F.col(temp_col).ordinary
    return (
        scorer.add_likelihoods(docs, text, temp_col)
        .withColumn("log_ratio", ratio)
        .drop(temp_col)
    )


def _labelled_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bigram keys, text offsets and per-bigram labels (1 if toxic) for each batch slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            keys, offsets = bigram_keys(batch["text"][row_slice])
            labels = np.repeat(
                batch["is_toxic"][row_slice].cast(pa.int64()).to_numpy(),
                np.diff(offsets),
            )
            yield keys, offsets, labels


def _count_batch_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield pre-aggregated bigram counts for each batch slice."""
    for keys, _, _ in _labelled_bigrams(batches):
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), ["key", "count"]
        )


def _count_batch_predecessors(
    share: _VocabularyShard, layout: _PartitionLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count how often each ``word`` in the shard follows bigram ``before``, per class and slice."""
    for keys, offsets, labels in _labelled_bigrams(batches):
        prev_keys = np.roll(keys, 1)
        prev_keys[offsets[:-1]] = 0
        table = pa.table(
            {
                "before": prev_keys,
                "word": keys & WORD_MASK,
                "part": layout.parts_of(keys, predecessors=prev_keys >> WORD_BITS),
                "is_toxic": labels == 1,
            }
        ).filter(share.holds(keys))
        table = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        # Sorting puts similar rows next to each other, which improves shuffle compression.
        yield from table.sort_by(
            [("word", "ascending"), ("is_toxic", "ascending")]
        ).to_batches()


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count occurrences and distinct predecessors per class for all words and repeated bigrams.

    The shuffle data is larger than the input text, so a large corpus is counted in one pass per
    vocabulary shard. Each pass is materialized, and only one shard's shuffle is on disk at a time.
    """
    distribute_package(examples.sparkSession)
    texts = examples.select(sanitize_text("text").alias("text"), "is_toxic")
    n_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = min(n_bytes // _TEXT_BYTES_PER_PASS + 1, _MAX_PASSES)
    layout = _choose_partition_layout(texts, n_bytes, passes)
    shard_counts = [
        _count_shard(texts, _VocabularyShard(i, passes), layout) for i in range(passes)
    ]
    return reduce(DataFrame.union, shard_counts)


def _choose_partition_layout(
    texts: DataFrame, n_bytes: int, passes: int
) -> _PartitionLayout:
    """Choose the number of tasks and detect hot keys from a sample. Neither affects the counts."""
    shuffle_partitions = get_shuffle_partitions(texts.sparkSession)
    n_tasks = max(n_bytes // (passes * _TEXT_BYTES_PER_TASK) + 1, shuffle_partitions)
    words_per_task = n_bytes / (passes * n_tasks) / _WORD_BYTES
    counts = _count_occurrences(texts.sample(_LAYOUT_SAMPLE, seed=0))
    frequent = counts.filter(
        F.col("count") > _BUSY_SHARE * words_per_task * _LAYOUT_SAMPLE
    )
    hot_keys = frequent.orderBy(F.desc("count")).limit(_MAX_BUSY).collect()
    return _PartitionLayout(
        n_tasks,
        busy_words=tuple(row.key for row in hot_keys if row.is_word),
        busy_bigrams=tuple(row.key for row in hot_keys if not row.is_word),
    )


def _count_occurrences(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each word and bigram."""
    bigrams = texts.mapInArrow(_count_batch_bigrams, "key BIGINT, count BIGINT")
    # Emit each bigram twice, for itself and for its second word, so one pass counts both.
    ngrams = bigrams.withColumn("is_word", F.explode(F.lit([True, False])))
    return ngrams.groupBy("is_word", _ngram_key()).agg(F.sum("count").alias("count"))


def _count_shard(
    texts: DataFrame, share: _VocabularyShard, layout: _PartitionLayout
) -> DataFrame:
    partial_counts = materialize(_count_predecessors(texts, share, layout))
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    hot_counts = partial_counts.filter("is_split").groupBy("is_word", "key").agg(*sums)
    counts = (
        partial_counts.filter("NOT is_split").drop("is_split").unionByName(hot_counts)
    )

    is_word = F.col("is_word")
    # A bigram counts as one context of its second word in each class where it occurs.
    contexts = {
        f"{name}_contexts": F.when(is_word, F.col(name)).otherwise(
            F.least(name, F.lit(1))
        )
        for name in CLASSES
    }
    words = counts.withColumns(contexts).withColumn("is_word", F.lit(True))
    words = words.groupBy(is_word, _ngram_key()).agg(*sums)
    bigrams = counts.filter(
        ~is_word & (F.col("ordinary") + F.col("toxic") >= MIN_COUNT)
    )
    return materialize(words.unionByName(bigrams), supersedes=partial_counts)


def _count_predecessors(
    texts: DataFrame, share: _VocabularyShard, layout: _PartitionLayout
) -> DataFrame:
    """Count occurrences and distinct predecessors per class for a shard's bigrams in one shuffle.

    A salted bigram (``is_split``) has several rows of partial counts that must be summed. Bigrams
    seen only once are aggregated under their second word (``is_word``).
    """
    df = texts.mapInArrow(
        partial(_count_batch_predecessors, share, layout),
        "before BIGINT, word BIGINT, part BIGINT, is_toxic BOOLEAN, count BIGINT",
    )
    key = F.shiftleft(F.col("before").bitwiseAND(WORD_MASK), WORD_BITS) + F.col("word")
    df = df.repartition(layout.tasks, "word", "part").withColumn("key", key)

    # The window and grouping keys both include word and part, so neither needs another shuffle.
    bigram_window = Window.partitionBy("key", "word", "part").orderBy(
        "before", "is_toxic"
    )
    full_window = bigram_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new = F.row_number().over(bigram_window) == F.rank().over(bigram_window)
    df = df.withColumns({"is_new": is_new, "total": F.sum("count").over(full_window)})

    in_class = {"ordinary": ~F.col("is_toxic"), "toxic": F.col("is_toxic")}
    occurrences = [
        F.sum(F.when(in_class[name], F.col("count")).otherwise(0)) for name in CLASSES
    ]
    contexts = [F.count_if(in_class[name] & F.col("is_new")) for name in CLASSES]
    return (
        df.withColumn("is_split", layout.is_split(F.col("part")))
        .withColumn("is_word", ~F.col("is_split") & (F.col("total") == 1))
        .groupBy("word", "part", "is_split", "is_word", _ngram_key())
        .agg(
            *[
                expr.alias(name)
                for expr, name in zip(
                    occurrences + contexts, _COUNT_COLUMNS, strict=True
                )
            ]
        )
        .drop("word", "part")
    )


def _ngram_key() -> Column:
    """Return the bigram ``key``, or the key of its second word when ``is_word`` is true."""
    key = F.col("key")
    return (
        F.when(F.col("is_word"), key.bitwiseAND(WORD_MASK)).otherwise(key).alias("key")
    )


def _calibrate(examples: DataFrame, scorer: LikelihoodScorer) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of all examples' log ratios. Return slope and intercept."""
    ratio = F.round("log_ratio", _CALIBRATION_DECIMALS).alias("ratio")
    bins = _with_log_ratio(examples, scorer, "text").groupBy(ratio, "is_toxic").count()
    histogram = bins.toArrow().sort_by(
        [("ratio", "ascending"), ("is_toxic", "ascending")]
    )
    ratios, labels, weights = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    n_toxic = weights @ labels
    n_non_toxic = weights @ (1 - labels)
    if not n_toxic or not n_non_toxic:
        return 0.0, float(np.log((n_toxic + 1) / (n_non_toxic + 1)))
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    scale = np.average(np.abs(ratios), weights=weights) or 1.0
    features = np.column_stack([ratios / scale, np.ones(len(ratios))])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        loss = weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return loss, features.T @ (weights * (sigmoid(log_odds) - targets))

    slope, intercept = minimize(objective, np.zeros(2), tolerance=1e-9)
    return float(slope / scale), float(intercept)
