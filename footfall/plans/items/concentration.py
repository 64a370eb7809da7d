"""Concentration of item views within each category, computed with custom window logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.operators.custom import RowRules, aggregate_windows, apply_to_windows
from footfall.operators.events import behavior_is
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import rank_all
from footfall.operators.windows import HOURLY_WINDOWS
from footfall.sources.feeds import BEHAVIOR_EVENTS


def _category_view_rules() -> RowRules:
    return RowRules(
        where=behavior_is("pv") & F.col("item_id").isNotNull(),
        keys={"category_id": F.col("category_id")},
        time_ms=F.col("ts") * SECOND,
    )


def items_covering_half(viewed: DataFrame, group: Sequence[str]) -> DataFrame:
    """Window callback that returns the fewest top items covering half of each group's views."""
    counts = viewed.groupBy(*group, "item_id").agg(F.count("*").alias("cnt"))
    totals = viewed.groupBy(*group).agg(F.count("*").alias("total"))
    ranked = lookup_join(rank_all(counts, group, "item_id"), totals, group)
    prior_views_below_half = 2 * (F.col("covered") - F.col("cnt")) < F.col("total")
    return ranked.filter(prior_views_below_half).select(
        *group, "rk", "item_id", "cnt", "covered"
    )


def custom_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly views and concentration (sum of squared item shares) per category."""
    # Decimal sums are exact, so the result does not depend on row order.
    cnt = F.col("cnt").cast("decimal(18, 0)")
    pv = F.sum("cnt")
    concentration = F.sum(cnt * cnt).cast("double") / (pv.cast("double") * pv)
    return aggregate_windows(
        BEHAVIOR_EVENTS.read(spark, data_dir),
        _category_view_rules(),
        HOURLY_WINDOWS,
        [pv.alias("pv"), concentration.alias("concentration")],
        count_by=["item_id"],
    )


def custom_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest items that cover half of each category's views in each hour."""
    events = BEHAVIOR_EVENTS.read(spark, data_dir)
    return apply_to_windows(
        events, _category_view_rules(), HOURLY_WINDOWS, items_covering_half
    )
