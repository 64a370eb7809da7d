"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

The features are structural (case, symbols, word lengths, repetition) rather than lexical, so one
model works across several languages. Scoring does not require a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.crf import LineChains, LineCrf, fit_crf
from footfall.llm.frames import small_side
from footfall.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_on_whitespace,
)
from footfall.llm.workers import map_texts
from footfall.session import materialize

# Regexes for word categories. The fraction of a line's words in each category is a feature.
_WORD_PATTERNS = {
    "sentence end": r"[\pL\pM\pN][.!?。][\p{Pf}\"')]?$",
    "capitalised": r"^\pP?\p{Lu}\P{Lu}*$",
    "plain": r"^\pP?[\pL\pM]+\pP?$",
    "short": r"^\pL{1,3}\pP?$",
    "shouted": r"\p{Lu}\p{Lu}",
    "numeric": r"\pN",
    "only symbols": r"^[^\pL\pN]+$",
    "symbol run": r"[^\pL\pM\pN]{2}",
}
N_FEATURES = len(_WORD_PATTERNS) + 10
# Scale up the fraction features so that one regularisation strength suits all features.
_SHARE_SCALE = 4


def _line_features(
    words: TokenizedTexts, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one feature row per line. Every line must contain at least one word."""
    first_idx = words.offsets[:-1]
    last_idx = words.offsets[1:] - 1
    n_words = np.diff(words.offsets)

    def scaled_fraction(flags: np.ndarray) -> np.ndarray:
        return (
            _SHARE_SCALE * np.add.reduceat(flags, first_idx, dtype=np.int32) / n_words
        )

    def match_words(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(words.vocabulary, pattern)
        return matches.to_numpy(zero_copy_only=False)[words.codes]

    masks = {
        category: match_words(pattern) for category, pattern in _WORD_PATTERNS.items()
    }
    line_word_keys = offsets_to_parent_indices(words.offsets) << 32 | words.codes
    line_indices = np.arange(len(lengths))
    columns = [
        *map(scaled_fraction, masks.values()),
        scaled_fraction(
            np.diff(line_word_keys, prepend=-1) == 0
        ),  # consecutive repeated words
        scaled_fraction(
            np.diff(np.sort(line_word_keys), prepend=-1) == 0
        ),  # all repeats in a line
        np.log(lengths / n_words),
        np.log(n_words) / 2,
        1 / n_words,
        masks["capitalised"][first_idx],
        masks["sentence end"][last_idx],
        np.isin(line_indices, offsets),
        np.isin(line_indices + 1, offsets),
        np.ones(len(line_indices)),
    ]
    return np.column_stack(columns)


def extract_line_chains(texts: pa.Array) -> tuple[LineChains, np.ndarray]:
    """Return the non-blank lines as CRF chains, along with their zero-based line numbers."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    starts = split.offsets.to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    non_blank = np.flatnonzero(lengths)
    offsets = np.searchsorted(non_blank, starts)
    features = _line_features(
        split_on_whitespace(lines.take(non_blank)), lengths[non_blank], offsets
    )
    chains = LineChains(features, lengths[non_blank], offsets)
    return chains, non_blank - starts[chains.owners]


def _extract_training_features(texts: pa.Array) -> pa.Array:
    """Return one flat list of line lengths and features per text."""
    chains, _ = extract_line_chains(texts)
    rows = np.column_stack([chains.lengths, chains.features]).astype(np.float32)
    return pa.ListArray.from_arrays(chains.offsets * rows.shape[1], rows.ravel())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_documents: int = 10_000,
    max_lines: int = 250_000,
    penalty: float = 0.3,
) -> LineCrf:
    """Fit the CRF on ``labels``, which marks each ``doc_id`` as good (1) or bad (0).

    Training uses a deterministic pseudo-random sample of up to ``max_documents`` whole documents,
    dropping those with the most lines if the total exceeds ``max_lines``. Null ids and null
    labels are ignored, and a document with conflicting labels counts as bad. With no training
    data, the model predicts a probability of 0.5 for every line.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sampled_labels = materialize(
        labels.groupBy(F.col(doc_id).alias("id"))
        .agg(F.min(F.col(label).cast("boolean")).alias("good"))
        .filter(F.col("good").isNotNull())
        .join(docs.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    width = N_FEATURES + 1
    features = map_texts(
        docs.sparkSession, "text", _extract_training_features, "array<float>"
    )
    examples = materialize(
        docs.join(small_side(sampled_labels), "id")
        .select("id", "good", features.alias("lines"))
        .withColumn("n_lines", (F.size("lines") / width).cast("long"))
    )
    # This unpartitioned window has one row per sampled document, so at most max_documents rows.
    cumulative_lines = F.sum("n_lines").over(Window.orderBy("n_lines", "id"))
    training_docs = (
        examples.groupBy("id")
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn("lines_so_far", cumulative_lines)
        .filter(F.col("lines_so_far").between(1, max_lines))
    )
    sample = (
        examples.join(F.broadcast(training_docs.select("id")), "id")
        .toArrow()
        .sort_by("id")
    )
    rows = (
        pc.list_flatten(sample["lines"])
        .to_numpy()
        .reshape(-1, width)
        .astype(np.float64)
    )
    chains = LineChains(
        rows[:, 1:], rows[:, 0], lengths_to_offsets(sample["n_lines"].to_numpy())
    )
    return fit_crf(chains, sample["good"].to_numpy(), penalty)


def _quality_score(docs: DataFrame, model: LineCrf, text: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(extract_line_chains(texts)[0]))

    # Round off floating-point noise, which can vary with a document's position in its batch.
    return F.round(map_texts(docs.sparkSession, text, score_batch, "double"), 9)


def score_quality(docs: DataFrame, model: LineCrf, text: str = "text") -> DataFrame:
    """Add or replace ``score``, the expected fraction of good lines weighted by line length.

    Null, empty and blank texts score 0.
    """
    return docs.withColumn("score", _quality_score(docs, model, text))


def filter_by_quality(
    docs: DataFrame, model: LineCrf, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the input rows with a quality score of at least ``min_score``."""
    return docs.filter(_quality_score(docs, model, text) >= min_score)


def label_lines(
    docs: DataFrame, model: LineCrf, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return id, zero-based ``line``, ``length``, ``p_good`` and ``good`` per non-blank line."""

    def label_batch(texts: pa.Array) -> pa.Array:
        chains, line_numbers = extract_line_chains(texts)
        values = [
            line_numbers,
            chains.lengths.astype(np.int64),
            model.marginals(chains),
        ]
        structs = pa.StructArray.from_arrays(values, ["line", "length", "p_good"])
        return pa.ListArray.from_arrays(chains.offsets, structs)

    return_type = "array<struct<line: bigint, length: bigint, p_good: double>>"
    labelled = docs.select(
        doc_id,
        F.inline_outer(map_texts(docs.sparkSession, text, label_batch, return_type)),
    )
    return labelled.filter(F.col("line").isNotNull()).withColumn(
        "good", F.col("p_good") >= 0.5
    )
