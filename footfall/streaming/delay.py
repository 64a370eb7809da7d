"""Watermarking for jobs whose input is unordered within a micro-batch.

Each batch is checked against the watermark set by earlier batches. Rejected rows go to the
``diverted`` side output, so every input row is either processed or diverted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.session import cached
from footfall.sinks.batch_log import BatchLog
from footfall.streaming.handover import BatchStateStore, max_known_time
from footfall.streaming.runner import Run, each_batch

# Called with a batch's rows, its ID, and the watermark before and after the batch.
BatchHandler = Callable[[DataFrame, int, int | None, int | None], None]


class WatermarkFilter:
    """Tracks the watermark: the latest ``time_ms`` minus the run's maximum delay, if one is set.

    Args:
        stream: A streaming DataFrame with ``time_ms``.
        deadline_ms: A row is late once the watermark exceeds this. Defaults to ``time_ms``.
    """

    def __init__(
        self, stream: DataFrame, run: Run, deadline_ms: Column | None = None
    ) -> None:
        self.handover = BatchStateStore(stream.sparkSession, run)
        self._run = run
        self._last_chance = F.col("time_ms") if deadline_ms is None else deadline_ms
        # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
        is_far_future = run.is_far_ahead(
            F.col("time_ms"), F.unix_millis(F.current_timestamp())
        )
        self._rows = stream.withColumn("diverted_as", F.when(is_far_future, "ahead"))
        self._diverted = BatchLog(
            stream.sparkSession, run.path("diverted"), self._rows.schema
        )

    @property
    def credible(self) -> DataFrame:
        """The stream without far-future rows, which would advance a watermark too far."""
        return _drop_diverted_rows(self._rows)

    def settled_before(self, batch_id: int) -> int | None:
        """Return the watermark saved by the previous batch."""
        return self.handover.note_before(batch_id).get("settled")

    def each_batch(self, handler: BatchHandler) -> DataStreamWriter:
        """Return a writer that passes each batch's non-diverted rows to ``handler``."""
        return each_batch(
            self._rows, lambda df, batch_id: self._admit(df, batch_id, handler)
        )

    def each_update(
        self, updates: DataFrame, handler: BatchHandler
    ) -> DataStreamWriter:
        """Return a writer that passes ``updates`` to ``handler``.

        ``updates`` comes from a stateful query over ``credible``. Spark silently drops late rows
        inside that query, so the input is unioned with the updates to capture them.
        """
        if self._run.max_delay_ms is None:
            return each_batch(
                updates,
                lambda df, batch_id: self._pass(df, batch_id, handler),
                "update",
            )

        def process_batch(combined_df: DataFrame, batch_id: int) -> None:
            updates_df, input_df = (
                combined_df.filter(F.isnotnull(side)).select(f"{side}.*")
                for side in combined_df.columns
            )
            with cached(combined_df):
                self._admit(
                    input_df,
                    batch_id,
                    lambda _, *progress: handler(updates_df, *progress),
                )

        update_structs = updates.select(F.struct("*").alias("update"))
        input_structs = self._rows.select(F.struct("*").alias("input"))
        return each_batch(
            update_structs.unionByName(input_structs, True), process_batch, "update"
        )

    def _pass(self, df: DataFrame, batch_id: int, handler: BatchHandler) -> None:
        handler(df, batch_id, None, None)
        self.handover.leave_note(batch_id)

    def _admit(self, df: DataFrame, batch_id: int, handler: BatchHandler) -> None:
        if self._run.max_delay_ms is None:
            self._pass(_drop_diverted_rows(df), batch_id, handler)
            return
        prev_watermark = self.settled_before(batch_id)
        late_reason = F.when(self._last_chance < F.lit(prev_watermark), "late")
        df = df.withColumn("diverted_as", F.coalesce("diverted_as", late_reason))
        self._diverted.write(df.filter(F.isnotnull("diverted_as")), batch_id)
        batch_watermark = (
            _drop_diverted_rows(df)
            .agg(F.max("time_ms") - self._run.max_delay_ms)
            .first()[0]
        )
        handler(
            _drop_diverted_rows(df),
            batch_id,
            prev_watermark,
            max_known_time(prev_watermark, batch_watermark),
        )
        self.handover.leave_note(
            batch_id, settled=max_known_time(prev_watermark, batch_watermark)
        )


def _drop_diverted_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull("diverted_as")).drop("diverted_as")
