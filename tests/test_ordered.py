"""Range-partitioned window operators match standard SQL windows and split skewed keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.ordered import with_previous_values, with_running_aggregate
from tests.support import collect_sorted_rows, settings

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: a third of the rows share one key and time; another third have a null key."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot \"key\"' WHEN 1 THEN NULL ELSE string(id % 101) END AS key",
        "IF(id % 3 = 0, 0, pmod(hash(id), 50)) AS time",
        "IF(id % 7 = 0, NULL, pmod(hash(id, 1), 1000)) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    "aggregate, include_own", [(F.sum, True), (F.sum, False), (F.max, False)]
)
def test_running_aggregate_matches_sql_window(rows, keys, aggregate, include_own):
    window_spec = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    window_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    result = with_running_aggregate(
        rows, keys, ORDER_COLUMNS, aggregate, {"total": F.col("value")}, include_own
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        rows.withColumn("total", aggregate("value").over(window_spec))
    )


@pytest.mark.parametrize("row_count", [600, 6000, 10**9])
def test_row_count_hint_does_not_change_totals(rows, row_count):
    window_spec = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    value_columns = {"total": F.col("value")}
    result = with_running_aggregate(
        rows, ["key"], ORDER_COLUMNS, F.sum, value_columns, row_count=row_count
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        rows.withColumn("total", F.sum("value").over(window_spec))
    )


@pytest.mark.parametrize("reach", [1, 3])
def test_previous_values_match_lag(rows, reach):
    window_spec = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    lagged_values = F.array(
        *[F.lag("value", offset + 1).over(window_spec) for offset in range(reach)]
    )
    result = with_previous_values(rows, ["key"], ORDER_COLUMNS, F.col("value"), reach)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        rows.withColumn("previous", lagged_values)
    )


def test_skewed_key_is_distributed_across_partitions(spark, rows):
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf):
        result = with_running_aggregate(
            rows, ["key"], ORDER_COLUMNS, F.sum, {"total": F.lit(1)}
        )
        partition_counts = result.groupBy(F.spark_partition_id()).agg(F.count("total"))
        assert max(count for _, count in partition_counts.collect()) < 6000 / 10
