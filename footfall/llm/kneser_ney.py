"""A pair of interpolated Kneser-Ney bigram models, one per class, that share their rare counts.

Two models estimated apart disagree about every rare expression by chance, and over a document that
noise drowns the few words that matter. Here an expression keeps its own class's count only to the
extent that the classes demonstrably differ on it; for the rest both back off to the pooled count.
The evidence is the number of distinct words that precede the expression, Kneser-Ney's continuation
count, so a thousand copies of a document prove no more than one.

The models are estimated by joins and sums and stay a table, so they grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import split_into_terms
from footfall.operators.joins import lookup_join
from footfall.session import materialize

CLASSES = ("ordinary", "toxic")
WORD_BITS = 31
WORD_MASK = 2**WORD_BITS - 1
# A word seen once counts as the unknown word, and a bigram seen once is left to the backoff.
MIN_COUNT = 2
TERMS_PER_BIGRAM = 3

_BOUNDARY, _ANY_WORD, _FIRST_WORD = range(3)
_CONTEXT_COLUMNS = tuple(f"{name}_contexts" for name in CLASSES)

# An expression sets the classes apart if it is this many times likelier in one of them ...
_DISTINCTIVE_ODDS = 3.0
# ... and it is given half of its own counts when the log-likelihood ratio for that is this high.
_CONFIDENCE_MIDPOINT = 5.0


@dataclass(frozen=True)
class ClassLanguageModels:
    """``log P(word | previous)`` is ``unknown`` plus three ``terms``, in each class.

    The terms are the backoff weight of the previous word, the word's continuation probability
    against the unknown word's, and what the bigram's own count adds to those two. ``counted`` is a
    stored table with a ``key``, a column per class, and how often the term's word or bigram was
    ``seen``. A term that it lacks is 0.
    """

    counted: DataFrame
    unknown: dict[str, float]

    @property
    def terms(self) -> DataFrame:
        """Each term's ``key`` and its value in each class."""
        return self.counted.drop("seen")


def bigram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bigrams, each as two word hashes in one integer, and where each text's bigrams start.

    A boundary mark stands before and after every text, so ``n`` words make ``n + 1`` bigrams.
    """
    words = split_into_terms(texts)
    hashes = np.maximum(
        words.hashes() >> np.uint64(64 - WORD_BITS), _FIRST_WORD
    ).astype(np.int64)
    marked = np.insert(hashes, words.offsets, _BOUNDARY)
    return marked[:-1] << WORD_BITS | marked[1:], words.offsets + np.arange(
        len(words.offsets)
    )


def term_keys(bigrams: np.ndarray) -> np.ndarray:
    """A row for each bigram, with the keys of its three terms."""
    backoff = bigrams & ~WORD_MASK | _ANY_WORD
    continuation = _ANY_WORD << WORD_BITS | bigrams & WORD_MASK
    return np.column_stack([backoff, continuation, bigrams])


def fit_language_models(counts: DataFrame, discount: float) -> ClassLanguageModels:
    """Build both models from stored ``counts``. Every distribution in them sums to 1.

    ``counts`` has a row for each word (``is_word``) and each repeated bigram, with its ``key``, its
    occurrences under the name of each class, and its distinct predecessors as ``<class>_contexts``.
    """
    is_known = _pooled_count(CLASSES) >= MIN_COUNT
    totals = _collect_sums(
        counts.filter("is_word"),
        *[
            F.when(is_known, F.col(name)).alias(name)
            for name in (*CLASSES, *_CONTEXT_COLUMNS)
        ],
        F.when(~is_known, _pooled_count(_CONTEXT_COLUMNS)).alias("unknown"),
    )
    words, unknown = _continuation_probabilities(
        counts.filter(F.col("is_word") & is_known), totals, discount
    )
    bigrams = materialize(_class_counts(counts.filter("NOT is_word"), words, totals))

    def kept(name: str) -> Column:
        return F.greatest(F.col(name) - discount, F.lit(0.0))

    histories = materialize(_context_totals(bigrams, words, kept))

    def backoff(name: str) -> Column:
        return F.log(F.col(f"{name}_spare") / F.col(f"{name}_total"))

    def continuation(name: str) -> Column:
        return F.log(f"{name}_continuation") - unknown[name]

    def own_count(name: str) -> Column:
        return F.log1p(
            kept(name) / (F.col(f"{name}_spare") * F.col(f"{name}_continuation"))
        )

    def terms(
        rows: DataFrame, key: Column, term: Callable[[str], Column], seen: str
    ) -> DataFrame:
        values = _per_class_columns(lambda name: term(name).cast("float"))
        return rows.select(key.alias("key"), *values, F.col(seen).alias("seen"))

    all_terms = (
        terms(
            histories,
            F.shiftleft("previous", WORD_BITS) + _ANY_WORD,
            backoff,
            "word_count",
        )
        .union(
            terms(
                words,
                F.col("word") + (_ANY_WORD << WORD_BITS),
                continuation,
                "word_count",
            )
        )
        .union(
            terms(
                lookup_join(bigrams, histories, ["previous"]),
                F.col("key"),
                own_count,
                "pooled",
            )
        )
    )
    return ClassLanguageModels(materialize(all_terms, supersedes=bigrams), unknown)


def _continuation_probabilities(
    words: DataFrame, totals: dict[str, float], discount: float
) -> tuple[DataFrame, dict[str, float]]:
    """Each ``word`` with its continuation probabilities, and their logarithms for unknown words."""
    shares = _class_proportions(totals, _CONTEXT_COLUMNS)
    words = words.withColumn(
        "trust", _distinctiveness_confidence(_CONTEXT_COLUMNS, shares)
    ).select(
        F.col("key").alias("word"),
        F.col("trust").alias("word_trust"),
        _pooled_count(CLASSES).alias("word_count"),
        *_interpolate_counts(_CONTEXT_COLUMNS, shares),
    )
    words = materialize(words)
    unknown = max(totals["unknown"], 1)
    freed = _per_class_columns(lambda name: F.least(name, F.lit(discount)), "_freed")
    sums = _collect_sums(words, *map(F.col, CLASSES), *freed, F.lit(1).alias("words"))
    # What the discount frees is spread evenly over all words and the unknown one.
    even_part = {
        name: (sums[f"{name}_freed"] + discount) / (sums["words"] + 1)
        for name in CLASSES
    }

    def probability(name: str, kept: Column | float) -> Column | float:
        return (kept + even_part[name]) / (sums[name] + unknown)

    known = _per_class_columns(
        lambda name: probability(name, F.greatest(F.col(name) - discount, F.lit(0.0))),
        "_continuation",
    )
    return (
        words.select("word", "word_trust", "word_count", *known),
        {name: math.log(probability(name, unknown - discount)) for name in CLASSES},
    )


def _class_counts(
    bigrams: DataFrame, words: DataFrame, totals: dict[str, float]
) -> DataFrame:
    """Each bigram's count in each class: its own as far as it or its second word is distinctive."""
    shares = _class_proportions(totals, CLASSES)
    own_trust = F.least(
        _distinctiveness_confidence(_CONTEXT_COLUMNS, shares),
        _distinctiveness_confidence(CLASSES, shares),
    )
    return (
        lookup_join(
            bigrams.withColumn("word", F.col("key").bitwiseAND(WORD_MASK)),
            words,
            ["word"],
        )
        .withColumn("trust", F.greatest(own_trust, "word_trust"))
        .select(
            "key",
            F.shiftright("key", WORD_BITS).alias("previous"),
            _pooled_count(CLASSES).alias("pooled"),
            *_interpolate_counts(CLASSES, shares),
            *[f"{name}_continuation" for name in CLASSES],
        )
    )


def _context_totals(
    bigrams: DataFrame, words: DataFrame, kept: Callable[[str], Column]
) -> DataFrame:
    """The total count after each ``previous`` word, and the spare part that goes to the backoff."""
    listed = bigrams.groupBy("previous").agg(
        F.sum("pooled").alias("pooled"),
        *_per_class_columns(F.sum),
        *_per_class_columns(lambda name: F.sum(kept(name)), "_kept"),
    )

    def total(name: str) -> Column:
        # A word starts as many bigrams as it ends. One more keeps a class that never saw it sound.
        return F.col("word_count") - F.col("pooled") + F.col(name) + 1

    return listed.join(words, F.col("previous") == F.col("word")).select(
        "previous",
        "word_count",
        *_per_class_columns(total, "_total"),
        *_per_class_columns(lambda name: total(name) - F.col(f"{name}_kept"), "_spare"),
    )


def _per_class_columns(
    value: Callable[[str], Column], suffix: str = ""
) -> list[Column]:
    return [value(name).alias(name + suffix) for name in CLASSES]


def _collect_sums(rows: DataFrame, *values: Column) -> dict[str, float]:
    rows = rows.select(*values)
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in rows.columns]
    return rows.agg(*sums).first().asDict()


def _pooled_count(counts: Sequence[str]) -> Column:
    ordinary, toxic = counts
    return F.col(ordinary) + F.col(toxic)


def _class_proportions(totals: dict[str, float], counts: Sequence[str]) -> list[float]:
    smoothed = [totals[name] + 1 for name in counts]
    return [total / sum(smoothed) for total in smoothed]


def _interpolate_counts(counts: Sequence[str], shares: Sequence[float]) -> list[Column]:
    """By ``trust``, between the pooled count and each class's own, scaled to the pooled corpus."""
    trust = F.col("trust")
    return [
        (trust * F.col(count) / share + (1 - trust) * _pooled_count(counts)).alias(name)
        for name, count, share in zip(CLASSES, counts, shares, strict=True)
    ]


def _distinctiveness_confidence(
    counts: Sequence[str], shares: Sequence[float]
) -> Column:
    """From 0 to 1, how surely an expression is distinctive of a class."""
    ordinary, toxic = map(F.col, counts)
    odds = [
        shares[1] / shares[0] * factor
        for factor in (1 / _DISTINCTIVE_ODDS, _DISTINCTIVE_ODDS)
    ]
    lowest, highest = (F.lit(bound / (1 + bound)) for bound in odds)
    observed = toxic / _pooled_count(counts)
    nearest = F.least(F.greatest(observed, lowest), highest)
    # The logarithm of 0 is null, and a class without occurrences adds no evidence.
    for_toxic = F.zeroifnull(toxic * F.log(observed / nearest))
    for_ordinary = F.zeroifnull(ordinary * F.log((1 - observed) / (1 - nearest)))
    certainty = 1 / (1 + F.exp(_CONFIDENCE_MIDPOINT - for_toxic - for_ordinary))
    without_evidence = 1 / (1 + math.exp(_CONFIDENCE_MIDPOINT))
    return F.greatest(
        (certainty - without_evidence) / (1 - without_evidence), F.lit(0.0)
    )
