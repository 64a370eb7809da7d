"""State persisted between micro-batches for jobs that use ``foreachBatch``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.files import HadoopFileSystem
from footfall.session import create_empty_df
from footfall.streaming.runner import Run


class BatchStateStore:
    """Stores a small metadata record and any number of named tables with the job's checkpoints.

    Spark only ever replays the latest batch. Even and odd batches write to separate directories,
    so a replay finds the previous batch's state intact and old state does not accumulate.
    """

    def __init__(self, spark: SparkSession, run: Run) -> None:
        self._spark = spark
        self._run = run
        self._files = HadoopFileSystem(spark)

    def note_before(self, batch_id: int) -> dict[str, Any]:
        """Return the previous batch's metadata, or an empty dict for the first batch."""
        if batch_id == 0:
            return {}
        metadata = self._files.read_note(self._place(batch_id - 1, "note.json"))
        if metadata is None or metadata["batch_id"] != batch_id - 1:
            raise RuntimeError(
                f"{self._run.output} lacks the state before batch {batch_id}"
            )
        return metadata

    def leave_note(self, batch_id: int, **values: Any) -> None:
        """Write the batch's metadata. Every batch must call this as its last step."""
        self._files.write_note(
            self._place(batch_id, "note.json"), {**values, "batch_id": batch_id}
        )

    def rows_before(
        self, batch_id: int, name: str, schema: str | StructType
    ) -> DataFrame:
        """Read the state table ``name`` written by the previous batch."""
        if batch_id == 0:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._place(batch_id - 1, name))

    def leave_rows(self, batch_id: int, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as state for the next batch, and return the stored copy."""
        df.write.mode("overwrite").parquet(self._place(batch_id, name))
        return self.rows_before(batch_id + 1, name, df.schema)

    def next_batch_id(self) -> int:
        """Return the ID that the next batch would get.

        End-of-input output is written under this ID without committing metadata. If more input
        arrives, the real batch overwrites that output, which prevents duplicates.
        """
        commits = [
            self._files.read_note(self._place(parity, "note.json")) for parity in (0, 1)
        ]
        return max(
            (commit["batch_id"] + 1 for commit in commits if commit is not None),
            default=0,
        )

    def _place(self, batch_id: int, name: str) -> str:
        return self._run.checkpoint(f"handover/{batch_id % 2}/{name}")


def max_known_time(*times: int | None) -> int | None:
    """Return the latest non-null time, or ``None`` if there is none."""
    return max((time for time in times if time is not None), default=None)
