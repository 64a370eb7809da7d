"""Merge logs from multiple servers into one feed ordered by event time."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.operators.events import filter_not_null
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import forward_asof_join, with_running_aggregate
from footfall.session import broadcast_if_small
from footfall.sinks.batch_log import BatchLog
from footfall.sources.feeds import SERVER_REQUESTS
from footfall.streaming.handover import BatchStateStore, max_known_time
from footfall.streaming.runner import Run, each_batch

_MERGED_SCHEMA = f"{SERVER_REQUESTS.schema}, seq_no BIGINT, released_by BIGINT"
_CLOCK_SCHEMA = "server_id BIGINT, clock_ms BIGINT"

# Materializes a named intermediate result, since running aggregates read their input repeatedly.
MaterializeFn = Callable[[str, DataFrame], DataFrame]


def run_merge_server_logs(
    requests: DataFrame, run: Run, disorder_ms: int = SECOND
) -> DataFrame:
    """Append requests to ``merged`` in event-time order, numbered by ``seq_no``, and return them.

    A server's clock is its maximum logged timestamp. The watermark trails the slowest server seen
    so far by ``disorder_ms`` and never decreases, so a lagging log only delays the others.
    ``released_by`` identifies the row that advanced the watermark to a request's timestamp, and is
    null for requests flushed at the end of input. Requests arriving at or below the watermark go to
    ``late``; rows with a null server or timestamp go to ``quarantine``. Files must arrive in
    ``arrival_no`` order.
    """
    spark = requests.sparkSession
    run.pin(spark, disorder_ms=disorder_ms)
    state_store = BatchStateStore(spark, run)
    merged_log = BatchLog(spark, run.path("merged"), _MERGED_SCHEMA)
    late_log = get_late_request_log(spark, run)
    quarantine_log = BatchLog(spark, run.path("quarantine"), SERVER_REQUESTS.schema)

    def read_pending(batch_id: int) -> DataFrame:
        return state_store.rows_before(batch_id, "waiting", SERVER_REQUESTS.schema)

    def emit_rows(df: DataFrame, row_count: int, batch_id: int) -> int:
        """Number and append ``row_count`` materialized rows. Return the total emitted so far."""
        offset = state_store.note_before(batch_id).get("released", 0)
        order_by = ["ts_ms", "arrival_no"]
        increment = {"seq_no": F.lit(1)}
        numbered = with_running_aggregate(
            df, [], order_by, F.sum, increment, row_count=row_count
        )
        merged_log.write(
            numbered.withColumn("seq_no", F.col("seq_no") + offset), batch_id
        )
        return offset + row_count

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = state_store.note_before(batch_id)
        save_rows = partial(state_store.leave_rows, batch_id)
        prev_arrival = metadata.get("arrival_no")
        watermark = metadata.get("watermark_ms")
        is_invalid = F.isnull("server_id") | F.isnull("ts_ms")
        min_arrival, max_arrival, n_valid = batch.agg(
            F.min("arrival_no"), F.max("arrival_no"), F.count_if(~is_invalid)
        ).first()
        if (
            min_arrival is not None
            and prev_arrival is not None
            and min_arrival <= prev_arrival
        ):
            raise ValueError(
                f"files are out of arrival order: row {min_arrival} follows {prev_arrival}"
            )
        quarantine_log.write(batch.filter(is_invalid), batch_id)

        valid_requests = filter_not_null(batch, "server_id", "ts_ms")
        clocks = state_store.rows_before(batch_id, "clocks", _CLOCK_SCHEMA)
        advances = save_rows(
            "ticks", _find_clock_advances(valid_requests, n_valid, clocks)
        )
        # A clock advance can only raise the watermark if its server is new or was the slowest.
        was_slowest = F.isnull("own_ms") | (F.col("own_ms") < F.col("slowest_ms"))
        slowest_advances = _with_min_clock(advances, clocks, save_rows).filter(
            was_slowest
        )
        candidates = slowest_advances.select(
            F.col("slowest_ms") - disorder_ms, "arrival_no"
        )
        watermarks = save_rows("marks", candidates.toDF("ts_ms", "released_by"))
        batch_watermark, n_watermarks = watermarks.agg(
            F.max("ts_ms"), F.count("*")
        ).first()
        new_watermark = max_known_time(watermark, batch_watermark)

        prev_pending = read_pending(batch_id)
        buffered = prev_pending.unionByName(valid_requests)
        n_buffered = prev_pending.count() + n_valid
        joined = forward_asof_join(
            buffered,
            watermarks,
            "ts_ms",
            "released_by",
            "arrival_no",
            row_count=n_buffered + n_watermarks,
        )
        joined = save_rows("judged", joined)
        # A request is late if an earlier row or batch advanced the watermark to its timestamp.
        watermark_passed = F.col("released_by") < F.col("arrival_no")
        is_late = (watermark_passed | (F.col("ts_ms") <= F.lit(watermark))).eqNullSafe(
            True
        )
        is_ready = F.col("ts_ms") <= F.lit(new_watermark)
        late_log.write(joined.filter(is_late), batch_id)
        pending = state_store.leave_rows(
            batch_id, "waiting", joined.filter(~is_ready)[batch.columns]
        )
        n_ready = n_buffered - late_log.read(batch_id).count() - pending.count()
        total_emitted = emit_rows(joined.filter(is_ready & ~is_late), n_ready, batch_id)

        clocks_by_server = clocks.union(advances["server_id", "ts_ms"]).groupBy(
            "server_id"
        )
        state_store.leave_rows(
            batch_id,
            "clocks",
            clocks_by_server.agg(F.max("clock_ms").alias("clock_ms")),
        )
        state_store.leave_note(
            batch_id,
            arrival_no=max_known_time(prev_arrival, max_arrival),
            watermark_ms=new_watermark,
            released=total_emitted,
        )

    run.execute(spark, results=each_batch(requests, process_batch))
    if run.finishes:
        final_batch_id = state_store.next_batch_id()
        remaining = read_pending(final_batch_id)
        emit_rows(
            remaining.withColumn("released_by", F.lit(None)),
            remaining.count(),
            final_batch_id,
        )
    return merged_log.read()


def get_late_request_log(spark: SparkSession, run: Run) -> BatchLog:
    """Return the side output for requests that arrived at or below the watermark."""
    return BatchLog(spark, run.path("late"), SERVER_REQUESTS.schema)


def _find_clock_advances(
    requests: DataFrame, row_count: int, clocks: DataFrame
) -> DataFrame:
    """Return rows that advance their server's clock from ``own_ms`` (initially null) to ``ts_ms``."""
    timestamps = requests["arrival_no", "server_id", "ts_ms"]
    max_inputs = {"own_ms": F.col("ts_ms")}
    with_clock = with_running_aggregate(
        timestamps,
        ["server_id"],
        ["arrival_no"],
        F.max,
        max_inputs,
        include_own=False,
        row_count=row_count,
    )
    with_clock = lookup_join(
        with_clock, broadcast_if_small(clocks), ["server_id"], "left"
    )
    with_clock = with_clock.select(
        *timestamps.columns, F.greatest("own_ms", "clock_ms").alias("own_ms")
    )
    return with_clock.filter(F.isnull("own_ms") | (F.col("own_ms") < F.col("ts_ms")))


def _with_min_clock(
    advances: DataFrame, clocks: DataFrame, save_rows: MaterializeFn
) -> DataFrame:
    """Add ``slowest_ms``: the minimum clock after each advance, across the servers seen so far.

    An *epoch* lasts until a new server appears. A server's clock at any row is the ``own_ms`` of
    its next row in the epoch, or its end-of-epoch clock if there is none. Since clocks only
    increase, the minimum across servers is a running minimum in reverse arrival order, which avoids
    storing every server's clock on each row.
    """
    n_advances, last_epoch = advances.agg(
        F.count("*"), F.count_if(F.isnull("own_ms"))
    ).first()
    new_server_flag = {"epoch": F.isnull("own_ms").cast("bigint")}
    with_epoch = with_running_aggregate(
        advances, [], ["arrival_no"], F.sum, new_server_flag, row_count=n_advances
    )
    with_epoch = save_rows("epochs", with_epoch)

    # There is at most one row per (server, epoch), and each server starts at most one epoch.
    server_window = Window.partitionBy("server_id").orderBy("epoch")
    valid_until = F.coalesce(F.lead("epoch").over(server_window) - 1, F.lit(last_epoch))
    epoch_end_clocks = (
        clocks.withColumn("epoch", F.lit(0))
        .union(with_epoch["server_id", "ts_ms", "epoch"])
        .groupBy("server_id", "epoch")
        .agg(F.max("clock_ms").alias("clock_ms"))
        .withColumns(
            {"clock_ms": F.max("clock_ms").over(server_window), "until": valid_until}
        )
        .withColumn("epoch", F.explode(F.sequence("epoch", "until")))
        .groupBy("epoch")
        .agg(F.min("clock_ms").alias("final_ms"))
    )
    with_reverse_key = with_epoch.withColumn("backwards", F.bitwise_not("arrival_no"))
    min_inputs = {"later_ms": F.col("own_ms")}
    with_suffix_min = with_running_aggregate(
        with_reverse_key,
        ["epoch"],
        ["backwards"],
        F.min,
        min_inputs,
        include_own=False,
        row_count=n_advances,
    )
    return lookup_join(
        with_suffix_min, broadcast_if_small(epoch_end_clocks), ["epoch"]
    ).select(*advances.columns, F.least("later_ms", "final_ms").alias("slowest_ms"))


def stream_merge_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ``seq_no`` and ``released_by`` in the merged feed (null if late)."""
    run = Run.once(spark, "merged-server-logs")
    merged = run_merge_server_logs(SERVER_REQUESTS.stream(spark, data_dir), run)
    all_requests = merged.unionByName(
        get_late_request_log(spark, run).read(), allowMissingColumns=True
    )
    return all_requests.select(
        "arrival_no", "server_id", "ts_ms", "seq_no", "released_by"
    )
