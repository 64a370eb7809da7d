"""Shopper activity profiles, maintained with incremental upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import HadoopFileSystem
from footfall.operators.events import BEHAVIOR_COUNTS, count_behaviors, filter_not_null
from footfall.session import new_scratch_path
from footfall.sinks.tables import by_hash
from footfall.sinks.upserts import UpsertTable
from footfall.sources.feeds import BEHAVIOR_EVENTS
from footfall.sources.loads import split_into_loads

DEFAULT_BUCKETS = 8
_SCHEMA = (
    "user_id BIGINT, first_ts BIGINT, last_ts BIGINT, pv BIGINT, carts BIGINT, favs BIGINT,"
    " buys BIGINT, last_item STRUCT<ts: BIGINT, arrival_no: BIGINT, item_id: BIGINT>"
)


class UserProfiles:
    """A table of each user's first and last event times, behavior counts and last item.

    The last item is stored with its event time so that a late-arriving older event cannot overwrite
    it. Each load writes only the users it contains. These rows are periodically compacted into hash
    ``buckets``, whose number cannot change once the table exists.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        HadoopFileSystem(spark).pin(f"{path}/_settings.json", buckets=buckets)
        self._table = UpsertTable(
            spark, path, _SCHEMA, by_hash("user_id", buckets), _combine
        )

    def apply(self, events: DataFrame, load_id: str) -> None:
        """Upsert profiles from a load of events, skipping loads that were already applied."""
        item = F.when(
            F.col("item_id").isNotNull(), F.struct("ts", "arrival_no", "item_id")
        )
        profiles = (
            filter_not_null(events, "user_id", "ts")
            .groupBy("user_id")
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                *count_behaviors(),
                F.max(item).alias("last_item"),
            )
        )
        self._table.add(profiles, load_id)

    def compact(self) -> None:
        """Merge pending loads into the buckets, for consumers that read the Parquet files directly."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the current profiles, one row per user."""
        stored = self._table.read()
        return stored.withColumn("last_item_id", F.col("last_item.item_id")).drop(
            "last_item"
        )


def _combine(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[F.sum(name).alias(name) for name in BEHAVIOR_COUNTS],
        F.max("last_item").alias("last_item"),
    )


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shopper profiles by upserting the feed in three incremental loads."""
    profiles = UserProfiles(spark, new_scratch_path(spark, "user-profiles"))
    for load_id, events in split_into_loads(
        BEHAVIOR_EVENTS.read(spark, data_dir)
    ).items():
        profiles.apply(events, load_id)
    profiles.compact()
    return profiles.read()
