"""Pipeline from raw documents to packed training sequences. Part of ``footfall.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the input tables. All stages but the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.quality import fit_quality_model, filter_by_quality
from footfall.llm.reports import (
    MIN_QUALITY,
    packing_layout,
    read_table,
    training_labels,
)
from footfall.llm.secret_scan import redact_secrets
from footfall.llm.signatures import MinHash
from footfall.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line classifier on the stored labels, then drop low-quality and empty documents."""
    training_docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(training_docs, training_labels(spark, sf_dir))
    return filter_by_quality(docs, model, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity of five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in length. No rows are dropped."""
    n_chars = F.col("n_chars")
    text_length = F.zeroifnull(F.length("text"))
    redacted = redact_secrets(docs.withColumn("n_chars", n_chars - text_length))
    return redacted.withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
