"""Detect benchmark contamination in documents with a prefix-filtered set join, without Python UDFs.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
an n-gram of ``window`` consecutive words of a benchmark item, or all words of a shorter item.

Each window is treated as the set of its three-word shingles, ordered by ascending corpus frequency.
Any set that shares ``k`` of its ``n`` elements must share one of its first ``n - k + 1``.
Containment requires all ``n``, so the prefix is just the rarest shingle, which serves as the join
key. Each match determines a candidate start position. Candidates that extend beyond the document
are discarded, and the rest are verified by exact comparison.

The corpus is never shuffled, so a phrase common to all documents cannot create a hot key. Instead,
the windows are broadcast in as many blocks as their size requires. Each block takes two corpus
scans: one to count shingle frequencies and one to probe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import filter_by_keys, sanitize_text
from footfall.operators.joins import lookup_join
from footfall.session import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Broadcast size estimates: overhead per window (excluding text and item ids), and size per item id.
_WINDOW_BYTES, _ITEM_BYTES = 160, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Check each document for overlap with a ``benchmark`` table of ``item_id`` and ``text``.

    Returns one row per input row, with the document id and:

    - ``n_words`` and ``n_hit``: the total word count and the count covered by matching windows;
    - ``spans``: runs of matched words, as zero-based ``start`` and exclusive ``end`` word offsets;
    - ``item_ids``: the sorted ids of benchmark items with a matching window;
    - ``contaminated``: whether there are matches and they cover at least ``min_percent`` of words.

    Null text has no words, and items without words produce no windows. Duplicate items count once.
    Items with a null id still produce matches but are omitted from ``item_ids``.
    """
    results = _compute_contamination(
        docs, benchmark, window, min_percent, doc_id, text, max_broadcast_bytes
    )
    exploded = results.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.drop("rows", "digest").withColumnRenamed("id", doc_id)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated; keep the rest unchanged."""
    results = _compute_contamination(
        docs, benchmark, window, min_percent, doc_id, text, max_broadcast_bytes
    )
    contaminated_keys = materialize(
        results.filter("contaminated").select("id", "digest")
    )
    return filter_by_keys(
        docs, [F.col(doc_id), F.xxhash64(text)], contaminated_keys, "anti"
    )


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    doc_id: str,
    text: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Compute contamination per id and text ``digest``, with the input row count in ``rows``."""
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    windows = materialize(_distinct_windows(benchmark, window))
    row_bytes = (
        F.octet_length("passage") + _WINDOW_BYTES + _ITEM_BYTES * F.size("item_ids")
    )
    total_bytes, widths = windows.agg(F.sum(row_bytes), F.collect_set("width")).first()
    n_blocks = (total_bytes or 0) // max_broadcast_bytes + 1

    tokenized_docs = docs.select(
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
        _words(text).alias("words"),
    )
    shingles = _document_shingles(tokenized_docs, sorted(widths) or [SHINGLE_WORDS])

    def probe_block(block_id: int) -> DataFrame:
        block = windows.filter(F.pmod(F.xxhash64("passage"), n_blocks) == block_id)
        occurrences = _find_occurrences(
            shingles,
            _select_rarest_shingles(block, shingles),
            list_all_rows=block_id == 0,
        )
        # Materialize all but the last block so only one broadcast table is in use at a time.
        return occurrences if block_id == n_blocks - 1 else materialize(occurrences)

    return _summarise_occurrences(
        reduce(DataFrame.unionByName, map(probe_block, range(n_blocks))), min_percent
    )


def _words(text: str) -> Column:
    sanitized = sanitize_text(text)
    # lower() is much faster but also changes non-ASCII letters, so use it only on ASCII text.
    lowercased = F.when(
        F.octet_length(sanitized) == F.length(sanitized), F.lower(sanitized)
    ).otherwise(F.translate(sanitized, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _hash_shingle(words: Column, start: Column, width: Column) -> Column:
    """Hash the ``width`` words beginning at ``start``. ``xxhash64`` ignores nulls."""
    return F.xxhash64(
        *[F.when(width > i, F.get(words, start + i)) for i in range(SHINGLE_WORDS)]
    )


def _distinct_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window's ``passage``, ``length``, shingle ``width`` and ``item_ids``."""
    length = F.least(F.size("words"), F.lit(window))
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .groupBy(
            F.array_join(F.slice("words", "first", window), " ").alias("passage"),
            length.alias("length"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
        .filter(F.col("length") > 0)
        .withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
    )


def _document_shingles(tokenized_docs: DataFrame, widths: list[int]) -> DataFrame:
    """Emit a row per word and shingle width. Each document, even if empty, has one ``is_first`` row."""
    last_word_idx = F.greatest(F.size("words") - 1, F.lit(0))
    return (
        tokenized_docs.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("at", F.explode(F.sequence(F.lit(0), last_word_idx)))
        .withColumn(
            "shingle", _hash_shingle(F.col("words"), F.col("at"), F.col("width"))
        )
        .withColumn("is_first", (F.col("at") == 0) & (F.col("width") == widths[0]))
    )


def _select_rarest_shingles(
    windows: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest ``shingle`` and ``offset``, dropping those not in the corpus."""
    window_shingles = (
        windows.withColumn("words", F.split("passage", " "))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
        )
        .withColumn(
            "shingle", _hash_shingle(F.col("words"), F.col("offset"), F.col("width"))
        )
    )
    frequencies = (
        corpus_shingles.join(
            F.broadcast(window_shingles.select("shingle").distinct()), "shingle", "semi"
        )
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    rarest_shingles = (
        lookup_join(
            window_shingles.select("passage", "shingle", "offset"),
            frequencies,
            ["shingle"],
            "left",
        )
        .groupBy("passage")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.frequency > 0")
    )
    return windows.join(rarest_shingles, "passage").select(
        "rarest.shingle", "rarest.offset", "passage", "length", "item_ids"
    )


def _find_occurrences(
    shingles: DataFrame, prefixes: DataFrame, list_all_rows: bool
) -> DataFrame:
    """Return a ``hit`` row per verified match, plus all ``is_first`` rows if ``list_all_rows``."""
    n_words, length = F.size("words"), F.col("length")
    start = F.col("at") - F.col("offset")
    within_bounds = (length <= n_words) & (start >= 0) & (start + length <= n_words)
    matches_passage = F.array_join(F.slice("words", start + 1, length), " ") == F.col(
        "passage"
    )
    is_match = F.when(within_bounds, matches_passage).otherwise(False)
    is_first = F.col("is_first") & F.lit(list_all_rows)
    return (
        shingles.join(F.broadcast(prefixes), "shingle", "left")
        .filter(is_first | is_match)
        .select(
            "id",
            "digest",
            n_words.cast("long").alias("n_words"),
            F.when(is_first, F.coalesce("passage", F.lit(""))).alias("first_match"),
            F.when(is_match, F.struct(start.alias("start"), length)).alias("hit"),
            F.when(is_match, F.col("item_ids")).alias("item_ids"),
        )
    )


def _summarise_occurrences(occurrences: DataFrame, min_percent: int) -> DataFrame:
    # The join emits a document's first shingle once per matching prefix and duplicate input row,
    # so counting per prefix recovers the input row count.
    per_match = occurrences.groupBy("id", "digest", "n_words", "first_match").agg(
        F.count("first_match").alias("rows"),
        F.collect_set("hit").alias("hits"),
        F.flatten(F.collect_set("item_ids")).alias("item_ids"),
    )
    hits = F.flatten(F.collect_list("hits"))
    hit_positions = F.transform(
        hits, lambda hit: F.sequence(hit.start, hit.start + hit.length - 1)
    )
    per_document = per_match.groupBy("id", "digest", "n_words").agg(
        F.max("rows").alias("rows"),
        _sorted_union(hit_positions).alias("hit"),
        _sorted_union(F.collect_list("item_ids")).alias("item_ids"),
    )

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~F.get("hit", i + step).eqNullSafe(pos + step)
        )

    spans = F.zip_with(
        find_span_boundaries(-1),
        find_span_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    n_hit = F.size("hit").cast("long")
    return per_document.select(
        "id",
        "digest",
        "rows",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
