"""A merge-on-read table whose upsert cost scales with the size of the changes, not the table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from footfall.files import HadoopFileSystem
from footfall.sinks.batch_log import BatchLog
from footfall.sinks.tables import Partitioning, Table

LOADS_PER_COMPACTION = 16


class UpsertTable:
    """Stages each load's changes in ``_pending`` and periodically compacts them into the table.

    ``read`` is always up to date. Other engines see the table as of the last ``compact``.

    Args:
        combine: Reduces stored rows and changes to one row per key. Must be associative and
            commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: Partitioning,
        combine: Callable[[DataFrame], DataFrame],
        loads_per_compaction: int = LOADS_PER_COMPACTION,
    ) -> None:
        self.path = path
        self._table = Table(spark, path, schema, layout)
        self._slots = BatchLog(spark, f"{path}/_pending", schema)
        self._combine = combine
        self._capacity = loads_per_compaction
        self._files = HadoopFileSystem(spark)

    def has(self, load: str | int) -> bool:
        """Return whether the load or micro-batch has been committed."""
        return (
            self._files.exists(self._receipt(load)) or str(load) in self._pending()[1]
        )

    def add(self, changes: DataFrame, load: str | int) -> None:
        """Upsert one load or micro-batch, skipping it if it has already been committed."""
        if not self.has(load):
            with self.adding(changes, load):
                pass

    @contextmanager
    def adding(self, changes: DataFrame, load: str | int) -> Iterator[DataFrame]:
        """Stage and yield a new load's changes, and commit them when the block exits normally."""
        self._compact_if_due()
        cycle, loads = self._pending()
        self._slots.write(changes, len(loads))
        yield self._slots.read(len(loads))
        self._files.write_note(
            self._note(len(loads)), {"cycle": cycle, "load": str(load)}
        )
        self._compact_if_due()

    def read(self) -> DataFrame:
        """Read the current rows. Use them before the next ``add``, which may rewrite the files."""
        self._compact_if_due()
        changes = self._changes(self._pending()[1])
        stored = self._table.read()
        return (
            stored
            if changes is None
            else self._combine(stored.union(changes))[stored.columns]
        )

    def compact(self) -> None:
        """Merge all pending changes into the affected partitions."""
        cycle, loads = self._pending()
        for load in loads:
            self._files.write_note(self._receipt(load), {})
        if loads:
            self._table.merge(
                self._changes(loads),
                lambda stored, changes: self._combine(stored.union(changes)),
                f"cycle-{cycle}",
            )

    def _compact_if_due(self) -> None:
        loads = self._pending()[1]
        # A pending load that already has a done marker indicates an interrupted compaction.
        if (
            len(loads) >= self._capacity
            or loads
            and self._files.exists(self._receipt(loads[0]))
        ):
            self.compact()

    def _pending(self) -> tuple[int, list[str]]:
        """Return the compaction count and the pending loads. Slots are reused across cycles."""
        markers = []
        while (marker := self._files.read_note(self._note(len(markers)))) is not None:
            markers.append(marker)
        cycle = markers[0]["cycle"] if markers else 0
        while self._table.has_merged(f"cycle-{cycle}"):
            cycle += 1
        return cycle, [marker["load"] for marker in markers if marker["cycle"] == cycle]

    def _changes(self, loads: list[str]) -> DataFrame | None:
        return (
            reduce(DataFrame.union, map(self._slots.read, range(len(loads))))
            if loads
            else None
        )

    def _note(self, slot: int) -> str:
        return f"{self.path}/_loads/slot-{slot}.json"

    def _receipt(self, load: str | int) -> str:
        return f"{self.path}/_loads/done-{quote(str(load), safe='')}"
