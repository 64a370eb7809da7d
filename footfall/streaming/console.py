"""Console output for published results, deduplicated across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.files import HadoopFileSystem
from footfall.sinks.batch_log import BatchLog
from footfall.sinks.text import print_rows
from footfall.streaming.runner import Run

PrintFn = Callable[[DataFrame], None]


class Console:
    """Prints rows with a ``window_end`` if console output is enabled, and checkpoints its progress.

    Duplicates are possible only if the job stops between printing and checkpointing.
    """

    def __init__(
        self, spark: SparkSession, run: Run, announce: PrintFn = print_rows
    ) -> None:
        self._run = run
        self._announce = announce
        self._files = HadoopFileSystem(spark)

    def show(self, df: DataFrame, batch_id: int, at_end_of_input: bool = False) -> None:
        """Print a batch's output, unless it has already been printed.

        Windows flushed at the end of input are emitted again if more input arrives. They are
        reprinted only if their rows have changed.
        """
        if not self._run.console:
            return
        path = self._run.checkpoint("console/printed.json")
        step = [batch_id, not at_end_of_input]
        last_printed = self._files.read_note(path)
        if last_printed is not None and step <= last_printed["step"]:
            return
        flushed_log = BatchLog(
            df.sparkSession, self._run.checkpoint("console/early"), df.schema
        )
        changed_windows = df.subtract(flushed_log.read()).select("window_end")
        self._announce(
            df.join(changed_windows, "window_end", "left_semi").select(*df.columns)
        )
        if at_end_of_input:
            flushed_log.write(df, 0)
        self._files.write_note(path, {"step": step})


class Publisher:
    """Appends rows to one of a job's outputs and prints them to its console."""

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        schema: str,
        announce: PrintFn = print_rows,
        output: str = "final",
    ) -> None:
        self.log = BatchLog(spark, run.path(output), schema)
        self._console = Console(spark, run, announce)

    def publish(
        self, df: DataFrame, batch_id: int, at_end_of_input: bool = False
    ) -> None:
        """Write ``df`` as the batch's output, and print it if console output is enabled."""
        self.log.write(df, batch_id)
        self._console.show(self.log.read(batch_id), batch_id, at_end_of_input)
