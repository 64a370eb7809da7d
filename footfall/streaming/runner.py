"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.files import HadoopFileSystem
from footfall.functions.time import HOUR, format_interval
from footfall.session import default_settings, create_empty_df, new_scratch_path

# Default to RocksDB so that state can exceed the heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Output, trigger and late-data settings for a streaming job.

    Attributes:
        output: Directory for results and checkpoints. Restarting a job with the same directory
            resumes it.
        every_ms: Processing-time trigger interval; the job runs until stopped. By default the job
            processes the available input and returns.
        end_of_input: Whether the input is complete, in which case open windows are emitted before
            the job returns. If more input does arrive, the next run corrects them.
        max_delay_ms: Allowed lateness, for jobs that accept late data: how long after its end a
            window is finalized and its state evicted. Later rows go to the ``diverted`` output. By
            default nothing is finalized before the end of input, so no row is ever too late.
        max_ahead_ms: When a maximum delay is set, rows more than this far ahead of the wall clock
            do not close any window. ``None`` trusts all timestamps.
        console: Also print windowed totals and rankings as they are published.
    """

    output: str
    every_ms: int | None = None
    end_of_input: bool = True
    max_delay_ms: int | None = None
    max_ahead_ms: int | None = HOUR
    console: bool = False

    @classmethod
    def once(cls, spark: SparkSession, name: str) -> Run:
        """Configure a run over bounded input that writes to a new directory on shared storage."""
        return cls(new_scratch_path(spark, name))

    @property
    def finishes(self) -> bool:
        """Whether the run ends by flushing its pending results."""
        return self.end_of_input and self.every_ms is None

    def is_far_ahead(self, time_ms: Column, now_ms: Column) -> Column:
        """Return whether a timestamp is further in the future than the allowed clock skew."""
        if self.max_delay_ms is None or self.max_ahead_ms is None:
            return F.lit(False)
        return time_ms > now_ms + self.max_ahead_ms

    def require_an_end(self) -> None:
        """Raise if neither the watermark nor the end of input would ever finalize results."""
        if self.every_ms is not None and self.max_delay_ms is None:
            raise ValueError(
                "to publish while it keeps running, this job needs a maximum delay"
            )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the path of ``name`` in the checkpoint directory."""
        return f"{self.output}/checkpoints/{name}"

    def pin(self, spark: SparkSession, **settings: object) -> None:
        """Record the settings that the stored state depends on, and raise if they differ on resume.

        Jobs that support a maximum delay must include ``max_delay_ms`` in ``settings``. For any
        other job, configuring one is an error.
        """
        if self.max_delay_ms is not None and "max_delay_ms" not in settings:
            raise ValueError("this job takes no maximum delay")
        HadoopFileSystem(spark).pin(self.checkpoint("settings.json"), **settings)

    def execute(self, spark: SparkSession, **writers: DataStreamWriter) -> None:
        """Run the named queries concurrently until all terminate or one fails."""
        trigger = (
            {"availableNow": True}
            if self.every_ms is None
            else {"processingTime": format_interval(self.every_ms)}
        )
        queries = []
        try:
            with default_settings(spark, _STATE_STORE_DEFAULTS):
                for name, writer in writers.items():
                    writer = writer.option("checkpointLocation", self.checkpoint(name))
                    queries.append(writer.trigger(**trigger).start())
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()


def each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn(batch_df, batch_id)`` with AQE available.

    Spark disables adaptive query execution (AQE) in a stateful query's private session. A union
    uses the session of its first input, so a union with an empty DataFrame rebinds the batch to
    the caller's session.
    """
    empty_df = create_empty_df(stream.sparkSession, stream.schema)
    return stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: batch_fn(empty_df.unionByName(batch_df), batch_id)
    )


def build_append_writer(
    stream: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to a Parquet directory."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer
