"""Next-day purchase propensity per shopper."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import DAY, SECOND, floor_div
from footfall.operators.events import (
    BEHAVIOR_COUNTS,
    count_behaviors,
    filter_shop_events,
)
from footfall.plans.models import DEFAULT_CUTOFF_TS
from footfall.session import materialize
from footfall.sources.feeds import BEHAVIOR_EVENTS


def score_shoppers(
    events: DataFrame, cut_ts: int, history_days: int = 7, training_days: int = 3
) -> DataFrame:
    """Predict each user's purchase probability ``score`` for the 24 hours after the cutoff.

    Only users seen before the cutoff are scored. A logistic regression is trained on the last
    ``training_days`` before the cutoff. Each day's features are the user's prior activity counts
    over all time, within ``history_days`` of the cutoff, and on the previous day. ``bought`` is the
    ground-truth label, returned for evaluation only.
    """
    if not 0 < training_days < history_days:
        raise ValueError(
            "training_days must be positive and leave some history before them"
        )
    snapshots = materialize(
        _build_feature_snapshots(events, cut_ts, history_days, training_days)
    )
    training_df = snapshots.filter(F.col("target_day") < 0).select(
        "features", F.col("bought").cast("double").alias("label")
    )
    scoring_df = snapshots.filter(F.col("target_day") == 0)
    n_examples, n_positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < n_positives < n_examples:
        scoring_df = (
            LogisticRegression(regParam=0.01).fit(training_df).transform(scoring_df)
        )
        score = vector_to_array(F.col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        score = F.lit((n_positives + 1) / (n_examples + 2))
    return scoring_df.select("user_id", F.round(score, 6).alias("score"), "bought")


def _build_feature_snapshots(
    events: DataFrame, cut_ts: int, history_days: int, training_days: int
) -> DataFrame:
    """Build point-in-time features and labels per user and ``target_day`` (0 starts at the cutoff)."""
    day = F.col("day")
    target_day = F.col("target_day")
    days_from_cutoff = floor_div(F.col("time_ms") - cut_ts * SECOND, DAY)
    daily_counts = (
        filter_shop_events(
            events.filter(F.col("ts") < cut_ts + DAY // SECOND), "user_id"
        )
        # Older rows only contribute to the all-time counts, so bucket them into a single day.
        .groupBy(
            "user_id",
            F.greatest(days_from_cutoff, F.lit(-history_days - 1)).alias("day"),
        )
        .agg(*count_behaviors())
        .withColumn(
            "target_day", F.explode(F.sequence(F.lit(-training_days), F.lit(0)))
        )
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    # Earlier target days have a shorter lookback, so scale their counts up to the full period.
    in_lookback = day.between(-history_days, target_day - 1)
    scale = history_days / (history_days + target_day)
    features = [
        *[sum_if(F.col(name), in_lookback) * scale for name in BEHAVIOR_COUNTS],
        *[sum_if(F.col(name), day < target_day) for name in BEHAVIOR_COUNTS],
        sum_if(F.lit(1), in_lookback) * scale,
        sum_if(F.col("pv"), day == target_day - 1),
        sum_if(F.col("carts") + F.col("favs"), day == target_day - 1),
    ]
    return (
        daily_counts.groupBy("user_id", "target_day")
        .agg(
            array_to_vector(F.array(*[F.log1p(value) for value in features])).alias(
                "features"
            ),
            (sum_if(F.col("buys"), day == target_day) > 0).alias("bought"),
            F.min(day).alias("first_day"),
        )
        .filter(F.col("first_day") < target_day)
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known shopper's purchase probability and label for the day after the cutoff."""
    return score_shoppers(BEHAVIOR_EVENTS.read(spark, data_dir), DEFAULT_CUTOFF_TS)
