"""Data quality checks that validate the typed feeds against the jobs' assumptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.events import BEHAVIORS, HTTP_METHODS
from footfall.operators.ordered import with_running_aggregate
from footfall.sources.feeds import ACCESS_EVENTS, BEHAVIOR_EVENTS


def run_quality_checks(
    df: DataFrame, time_col: str, code_col: str, known_codes: Sequence[str]
) -> DataFrame:
    """Count failing rows per check, returning ``check_name``, ``failed`` and the feed's ``total``.

    The checks are ``null_<column>`` for every column, ``repeated`` for a duplicate of an earlier
    row, ``out_of_order`` for a timestamp older than that of an earlier row, and ``unknown_code``.
    """
    columns = [name for name in df.columns if name != "arrival_no"]
    copies = F.col("copies")
    content_checks = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .select(
            copies.alias("total"),
            *[F.when(F.isnull(name), copies).alias(f"null_{name}") for name in columns],
            (copies - 1).alias("repeated"),
            F.when(~F.col(code_col).isin(*known_codes), copies).alias("unknown_code"),
        )
    )
    max_exprs = {"newest": F.col(time_col)}
    order_checks = with_running_aggregate(
        df.select("arrival_no", time_col), [], ["arrival_no"], F.max, max_exprs
    )
    order_checks = order_checks.select(
        F.when(F.col(time_col) < F.col("newest"), 1).alias("out_of_order")
    )

    failures = content_checks.unionByName(order_checks, allowMissingColumns=True)
    totals = failures.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in failures.columns]
    )
    checks = totals.unpivot("total", None, "check_name", "failed")
    return checks.select("check_name", "failed", "total")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, out-of-order rows and unknown codes in both typed feeds."""
    shop_checks = run_quality_checks(
        BEHAVIOR_EVENTS.read(spark, data_dir), "ts", "behavior", BEHAVIORS
    )
    web_checks = run_quality_checks(
        ACCESS_EVENTS.read(spark, data_dir), "ts_ms", "http_method", HTTP_METHODS
    )
    return shop_checks.select(
        F.lit(BEHAVIOR_EVENTS.name).alias("feed"), "*"
    ).unionByName(web_checks.select(F.lit(ACCESS_EVENTS.name).alias("feed"), "*"))
