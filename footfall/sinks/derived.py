"""A table maintained from stored summaries, for results that cannot be updated from their rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.files import HadoopFileSystem
from footfall.operators.joins import filter_to_batch_keys
from footfall.session import cached
from footfall.sinks.tables import Table
from footfall.sinks.upserts import UpsertTable


@dataclass(frozen=True)
class DerivedTable:
    """Stores each load's summary and upserts the resulting changes into the result table.

    New summary rows are combined only with stored rows that share their partition and ``keys``.
    No state is held in memory between loads, so rows are included however late they arrive.

    Attributes:
        changes: Takes the matching stored summary rows and the new ones; returns rows to upsert.
    """

    summaries: Table
    result: UpsertTable
    keys: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    changes: Callable[[DataFrame, DataFrame], DataFrame]

    def apply(self, df: DataFrame, load: str | int) -> None:
        """Apply one load or micro-batch, skipping it if it has already been applied."""
        if self.result.has(load):
            return
        # Summaries from an interrupted load must be excluded until that load is fully applied.
        fs = HadoopFileSystem(df.sparkSession)
        path = f"{self.summaries.path}/_loads/unfinished.json"
        started = (fs.read_note(path) or {}).get("loads", [])
        unfinished = sorted(
            {str(load), *(name for name in started if not self.result.has(name))}
        )
        fs.write_note(path, {"loads": unfinished})
        with cached(self.summarize(df)) as summary:
            self.summaries.add_load(summary, str(load))
            stored = self.summaries.read_other_loads(
                self.summaries.partitions_of(summary), *unfinished
            )
            self.result.add(
                self.changes(filter_to_batch_keys(stored, summary, self.keys), summary),
                load,
            )

    def compact(self) -> None:
        """Compact the result table so that readers accessing its files directly see all changes."""
        self.result.compact()
