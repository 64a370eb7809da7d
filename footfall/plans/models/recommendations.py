"""Personalized item recommendations based on each user's category preferences.

A mixture model draws a user's next item either from a category they viewed, weighted by how many
items they viewed there, or from the whole shop. In both cases items are weighted by popularity. The
model is fitted from counts, and the exact top N is found without scoring every user-item pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.events import filter_views
from footfall.operators.joins import lookup_join, filter_to_batch_keys
from footfall.operators.ordered import with_running_aggregate
from footfall.operators.ranking import rank_all, top_n
from footfall.operators.sizing import repartition_by_row_count
from footfall.plans.models import DEFAULT_CUTOFF_TS
from footfall.session import default_settings, materialize
from footfall.sources.feeds import BEHAVIOR_EVENTS

# Narrow rows of IDs grow to about ten times their shuffle size when sorted or aggregated.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def recommend_items(
    events: DataFrame, cut_ts: int, n: int = 10, prior_weight: float = 10.0
) -> DataFrame:
    """Recommend each user's top ``n`` unseen items from those others viewed before the cutoff.

    Items are ranked by popularity per ``shelf``, which is a category ID, or null for the shop-wide
    ranking. A user's scores never increase further down a ranking, so only the first ``n`` unseen
    items in each ranking are candidates.

    Args:
        prior_weight: Weight of the shop-wide popularity prior, as a pseudo-count of viewed items.
    """
    history = filter_views(events.filter(F.col("ts") < cut_ts), "user_id", "item_id")
    with default_settings(events.sparkSession, _SMALL_PARTITION_CONF):
        item_ranks, preferences = _compute_user_preferences(history, n, prior_weight)
        candidate_ranks = preferences.select(
            "user_id", "shelf", "weight", F.explode("unseen").alias("rk")
        )
        # Prune the lookup table, since most users' candidates share the same few top ranks.
        item_ranks = materialize(
            filter_to_batch_keys(item_ranks, candidate_ranks, ["shelf", "rk"]),
            supersedes=item_ranks,
        )
    candidates = lookup_join(candidate_ranks, item_ranks, ["shelf", "rk"]).select(
        "user_id", "item_id", (F.col("weight") * F.col("viewers")).alias("score")
    )
    # A user has at most n candidates per ranking, regardless of how many items they have viewed.
    scores = (
        repartition_by_row_count(candidates, n * preferences.count(), "user_id")
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_n(scores, ["user_id"], "item_id", n, score="score")
    return recommendations.select("user_id", "rk", "item_id")


def _compute_user_preferences(
    history: DataFrame, n: int, prior_weight: float
) -> tuple[DataFrame, DataFrame]:
    """Materialize the item ranks and each user's ``weight`` and ``unseen`` ranks per ``shelf``."""
    user_items = materialize(
        history.groupBy("user_id", "item_id").agg(
            F.min("category_id").alias("category_id")
        )
    )
    prior_term = prior_weight / max(user_items.count(), 1)
    ranking_key = F.explode(
        F.array_distinct(F.array("category_id", F.lit(None)))
    ).alias("shelf")
    item_popularity = _compute_item_stats(user_items).select(
        "item_id", "viewers", ranking_key
    )
    item_ranks = materialize(
        rank_all(item_popularity, ["shelf"], "item_id", score="viewers")
    )
    viewer_totals = item_ranks.groupBy("shelf").agg(
        F.sum("viewers").alias("shelf_viewers")
    )

    seen_ranks = lookup_join(user_items, item_ranks, ["item_id"]).select(
        "user_id", "shelf", "rk"
    )
    preferences = lookup_join(
        _find_first_unseen_ranks(seen_ranks, n), viewer_totals, ["shelf"]
    )
    category_term = F.when(F.isnull("shelf"), 0.0).otherwise(
        F.col("seen") / F.col("shelf_viewers")
    )
    weight = (category_term + prior_term).alias("weight")
    return item_ranks, materialize(
        preferences.select("user_id", "shelf", weight, "unseen")
    )


def _find_first_unseen_ranks(seen_ranks: DataFrame, n: int) -> DataFrame:
    """Return the ``seen`` count and the first ``n`` ``unseen`` ranks per user and ``shelf``.

    The k-th unseen rank is k plus the number of seen ranks preceded by fewer than k unseen ranks.
    """
    group_cols = ["user_id", "shelf"]
    numbered = with_running_aggregate(
        materialize(seen_ranks), group_cols, ["rk"], F.sum, {"nth": F.lit(1)}
    )
    gaps_before = F.col("rk") - F.col("nth")
    unseen_ranks = F.array(*[k + F.count_if(gaps_before < k) for k in range(1, n + 1)])
    return numbered.groupBy(*group_cols).agg(
        F.count("*").alias("seen"), unseen_ranks.alias("unseen")
    )


def _compute_item_stats(user_items: DataFrame) -> DataFrame:
    """Compute each item's distinct ``viewers`` and its most common non-null category by viewers."""
    category = F.col("category_id")
    support = F.when(category.isNotNull(), F.struct("viewers", category))
    return (
        user_items.groupBy("item_id", "category_id")
        .agg(F.count("*").alias("viewers"))
        .groupBy("item_id")
        .agg(
            F.max(support)["category_id"].alias("category_id"),
            F.sum("viewers").alias("viewers"),
        )
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, based on views before the cutoff."""
    return recommend_items(BEHAVIOR_EVENTS.read(spark, data_dir), DEFAULT_CUTOFF_TS)
