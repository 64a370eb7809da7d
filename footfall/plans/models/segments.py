"""K-means segmentation of shoppers by behavior counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.events import BEHAVIOR_COUNTS, count_behaviors, filter_not_null
from footfall.session import materialize
from footfall.sources.feeds import BEHAVIOR_EVENTS

_MAX_ATTEMPTS = 10


def segment_users(events: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each user's behavior counts and ``segment``, numbered from least to most active.

    Counts are log-transformed so that outliers such as crawlers do not get their own segment.
    Users with identical counts share one weighted point, which greatly shrinks the training set.
    """
    features = array_to_vector(F.array(*[F.log1p(name) for name in BEHAVIOR_COUNTS]))
    users = materialize(
        filter_not_null(events, "user_id").groupBy("user_id").agg(*count_behaviors())
    )
    points = materialize(
        users.groupBy(*BEHAVIOR_COUNTS).count().withColumn("features", features)
    )
    k = min(n_segments, points.count())
    if k < 2:
        return users.withColumn("segment", F.lit(0))
    model = _fit_without_empty_clusters(points, k)
    cluster_activity = [
        (center.sum(), index) for index, center in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit(
        [sorted(cluster_activity).index(entry) for entry in cluster_activity]
    )
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(
        *users.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _fit_without_empty_clusters(points: DataFrame, k: int) -> KMeansModel:
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=k, weightCol="count", initSteps=k, maxIter=100, seed=seed).fit(
            points
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a segment empty from {_MAX_ATTEMPTS} different starts"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into four segments by their views, carts, favourites and purchases."""
    return segment_users(BEHAVIOR_EVENTS.read(spark, data_dir))
