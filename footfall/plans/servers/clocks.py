"""Clock skew detection for clients whose fast clocks make other requests appear late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.operators.events import filter_not_null
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_previous_values, with_running_aggregate
from footfall.session import materialize
from footfall.sources.feeds import SERVER_REQUESTS


def find_fast_clocks(
    requests: DataFrame,
    tolerance_ms: int = SECOND,
    n_neighbours: int = 10,
    min_requests: int = 5,
    min_percent_ahead: int = 75,
) -> DataFrame:
    """Return IPs whose timestamps are consistently ahead by more than ``tolerance_ms``.

    A request's clock skew is its timestamp minus the median over that request and ``n_neighbours``
    rows on either side in its server's log. For each flagged IP, the result has its ``requests``
    count, median skew (``lead_ms``) and ``made_late``: the number of requests from other IPs that
    fell more than the tolerance behind a maximum timestamp it had set in the same log.
    """
    logs = filter_not_null(requests, "server_id", "ip", "ts_ms")[
        "arrival_no", "server_id", "ip", "ts_ms"
    ]
    annotated = materialize(
        _with_clock_skew(_with_lateness_cause(logs, tolerance_ms), n_neighbours)
    )
    ahead_count = F.count_if(F.col("lead_ms") > tolerance_ms)
    fast_clients = (
        annotated.groupBy("ip")
        .agg(F.count("*").alias("requests"), ahead_count.alias("ahead"))
        .filter(F.col("requests") >= min_requests)
        .filter(100 * F.col("ahead") >= min_percent_ahead * F.col("requests"))
    )
    skew_counts = materialize(
        lookup_join(annotated, fast_clients, ["ip"])
        .groupBy("ip", "requests", "lead_ms")
        .count()
    )
    cumulative = with_running_aggregate(
        skew_counts, ["ip"], ["lead_ms"], F.sum, {"so_far": F.col("count")}
    )
    medians = (
        cumulative.filter(2 * F.col("so_far") >= F.col("requests"))
        .groupBy("ip", "requests")
        .agg(F.min("lead_ms").alias("lead_ms"))
    )
    late_by_cause = annotated.filter(F.col("blamed") != F.col("ip")).groupBy(
        F.col("blamed").alias("ip")
    )
    return medians.join(late_by_cause.count(), "ip", "left").select(
        "ip", "requests", "lead_ms", F.zeroifnull("count").alias("made_late")
    )


def _with_lateness_cause(logs: DataFrame, tolerance_ms: int) -> DataFrame:
    """Add ``blamed`` to late requests: the IP that first set the log's running maximum timestamp."""
    max_inputs = {
        "record": F.struct(
            "ts_ms", F.bitwise_not("arrival_no").alias("earliness"), "ip"
        )
    }
    with_max = with_running_aggregate(
        logs, ["server_id"], ["arrival_no"], F.max, max_inputs, include_own=False
    )
    is_late = F.col("ts_ms") < F.col("record.ts_ms") - tolerance_ms
    return with_max.withColumn("blamed", F.when(is_late, F.col("record.ip"))).drop(
        "record"
    )


def _with_clock_skew(logs: DataFrame, n_neighbours: int) -> DataFrame:
    event_time = F.col("ts_ms")
    partition_keys = ["server_id"]
    with_preceding = with_previous_values(
        materialize(logs), partition_keys, ["arrival_no"], event_time, n_neighbours
    )
    with_reverse_key = with_preceding.withColumnRenamed(
        "previous", "before"
    ).withColumn("backwards", F.bitwise_not("arrival_no"))
    window_times = F.sort_array(
        F.array_compact(F.concat("before", F.array(event_time), "previous"))
    )
    median = F.get("around", F.shiftright(F.size("around") - 1, 1))
    return (
        with_previous_values(
            materialize(with_reverse_key),
            partition_keys,
            ["backwards"],
            event_time,
            n_neighbours,
        )
        .withColumn("around", window_times)
        .select("ip", "blamed", (event_time - median).alias("lead_ms"))
    )


def fast_clock_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with consistently fast clocks and how many requests they make appear late."""
    return find_fast_clocks(SERVER_REQUESTS.read(spark, data_dir))
