"""Partitioned Parquet tables with idempotent writes.

Tables are plain Parquet directories that any engine can read. They assume one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.files import HadoopFileSystem
from footfall.functions.time import HOUR, floor_to, utc_date
from footfall.session import cached, create_empty_df

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column: its name and the date or numeric expression that computes it."""

    name: str
    value: Column


def by_window_date() -> Partitioning:
    """Partition by the UTC date of ``window_end``."""
    return Partitioning("window_date", utc_date(F.col("window_end")))


def by_window_hour() -> Partitioning:
    """Partition by ``window_end`` truncated to the hour, in epoch milliseconds."""
    return Partitioning("window_hour", floor_to(F.col("window_end"), HOUR))


def by_hash(column: str, buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for tables without a time column."""
    return Partitioning("bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))


def replace_windows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge by replacing all stored rows of each window that appears in ``changes``."""
    changed_windows = changes.select("window_end").distinct()
    return stored.join(changed_windows, "window_end", "left_anti").unionByName(changes)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing splits a skewed partition across tasks and writes a small one as a single file.
    """
    writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def overwrite_load(rows: DataFrame, path: str, load: str, *partition_by: str) -> None:
    """Replace all of a load's data with ``rows``, stored in ``load`` subpartitions of the table.

    If the load was written before, any of its subpartitions that receive no new rows are emptied.
    """
    fs = HadoopFileSystem(rows.sparkSession)
    marker_path = f"{path}/_loads/begun-{quote(load, safe='')}"
    folders = [path] if fs.exists(marker_path) else []
    for column in partition_by:
        entries = [(folder, name) for folder in folders for name in fs.names_in(folder)]
        folders = [
            f"{folder}/{name}"
            for folder, name in entries
            if name.startswith(f"{column}=")
        ]
    previous_files = {
        f"{folder}/{name}": set(fs.names_in(f"{folder}/{name}"))
        for folder in folders
        for name in fs.names_in(folder)
        if unquote(name) == f"load={load}"
    }
    fs.write_note(marker_path, {})
    overwrite_partitions(
        rows.withColumn("load", F.lit(load)), path, *partition_by, "load"
    )
    # Every write generates new file names, so an unchanged listing means the data is stale.
    for folder, file_names in previous_files.items():
        if file_names == set(fs.names_in(folder)):
            empty_df = create_empty_df(
                rows.sparkSession, rows.drop(*partition_by).schema
            )
            empty_df.write.parquet(folder, "overwrite")


class Table:
    """A Parquet table in which each write reads and rewrites only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        layout: Partitioning,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._with_load = StructType([*self._schema, StructField("load", StringType())])
        self._layout = layout
        self._files = HadoopFileSystem(spark)

    def scan(self) -> DataFrame:
        """Read the table with its partition column, so that filters on it can prune partitions."""
        return self._scan(self._schema)

    def scan_loads(self) -> DataFrame:
        """Like ``scan``, but also include the ``load`` that added each row."""
        return self._scan(self._with_load)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if partitions is None:
            return self.scan().select(*self._schema.names)
        return self._read_folders(partitions, self._schema)

    def read_load(self, partitions: Collection[str], load: str) -> DataFrame:
        """Read the rows that ``load`` added to ``partitions``."""
        rows = self._read_folders(partitions, self._with_load)
        return rows.filter(F.col("load") == load).drop("load")

    def read_other_loads(self, partitions: Collection[str], *loads: str) -> DataFrame:
        """Read ``partitions`` excluding ``loads``, so a rerun of those loads sees the same rows."""
        rows = self._read_folders(partitions, self._with_load)
        return rows.filter(~F.col("load").isin(*loads)).drop("load")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows`` as sorted strings."""
        values = rows.select(self._layout.value.alias("name")).distinct()
        return sorted(
            row.name for row in values.select(F.col("name").cast("string")).collect()
        )

    def add_load(self, rows: DataFrame, load: str) -> None:
        """Write ``rows`` as a load. Rerunning a load replaces only its own rows."""
        overwrite_load(self._located(rows), self.path, load, self._layout.name)

    def extend_load(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` to an existing load. The caller must exclude rows already stored."""
        load_df = self._located(rows).withColumn("load", F.lit(load))
        writer = load_df.hint("rebalance", self._layout.name).write
        writer.partitionBy(self._layout.name, "load").parquet(self.path, "append")

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and empty the rest of ``partitions``."""
        existing_partitions = self._stored(partitions)
        if not existing_partitions:
            overwrite_partitions(self._located(rows), self.path, self._layout.name)
            return
        with cached(rows):
            stale_partitions = set(existing_partitions) - set(self.partitions_of(rows))
            overwrite_partitions(self._located(rows), self.path, self._layout.name)
        for name in stale_partitions:
            create_empty_df(self._spark, self._schema).write.parquet(
                self._folder(name), "overwrite"
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFn,
        idempotency_key: str | int | None = None,
    ) -> None:
        """Upsert by rewriting the affected partitions as ``merge_fn(stored, changes)``.

        The affected partitions are backed up first, so an interrupted merge is rolled back by the
        next one. ``changes`` is read more than once; cache it if it is expensive to compute.

        Args:
            idempotency_key: A load name or the latest micro-batch ID. The merge is skipped if one
                has already been committed with this key.
        """
        marker = _build_idempotency_marker(
            uuid.uuid4().int if idempotency_key is None else idempotency_key
        )
        self._undo_unfinished_merge()
        if self._is_complete(marker):
            return
        affected_partitions = self.partitions_of(changes)
        backup = self._back_up(affected_partitions)
        start_marker = {**marker, "partitions": affected_partitions, "backup": backup}
        self._files.write_note(self._note("started"), start_marker)
        if affected_partitions:
            self.replace(merge_fn(self._read_backup(backup), changes))
        self._files.write_note(self._note(marker["receipt"]), marker)
        if backup is not None:
            self._files.remove(self._backup_folder(backup))

    def has_merged(self, idempotency_key: str | int) -> bool:
        """Return whether a merge has been committed with this idempotency key."""
        return self._is_complete(_build_idempotency_marker(idempotency_key))

    def _scan(self, schema: StructType) -> DataFrame:
        prefix = f"{self._layout.name}="
        if not any(name.startswith(prefix) for name in self._files.names_in(self.path)):
            empty_df = create_empty_df(self._spark, schema)
            return empty_df.withColumn(self._layout.name, self._layout.value)
        return self._spark.read.schema(schema).parquet(self.path)

    def _is_complete(self, merge: dict) -> bool:
        commit_marker = self._files.read_note(self._note(merge["receipt"]))
        return commit_marker is not None and commit_marker["id"] == merge["id"]

    def _read_folders(
        self, partitions: Collection[str], schema: StructType
    ) -> DataFrame:
        folders = [self._folder(name) for name in self._stored(partitions)]
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def _undo_unfinished_merge(self) -> None:
        start_marker = self._files.read_note(self._note("started"))
        if start_marker is not None and not self._is_complete(start_marker):
            self.replace(
                self._read_backup(start_marker["backup"]), start_marker["partitions"]
            )

    def _back_up(self, partitions: Collection[str]) -> str | None:
        if not self._stored(partitions):
            return None
        backup = f"backup-{uuid.uuid4().hex}"
        self.read(partitions).write.parquet(self._backup_folder(backup))
        return backup

    def _read_backup(self, backup: str | None) -> DataFrame:
        if backup is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            self._backup_folder(backup)
        )

    def _stored(self, partitions: Collection[str]) -> list[str]:
        return [name for name in partitions if self._files.exists(self._folder(name))]

    def _located(self, rows: DataFrame) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType) for field in self._schema]
        return rows.select(*columns, self._layout.value.alias(self._layout.name))

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self._layout.name}={partition}"

    def _backup_folder(self, backup: str) -> str:
        return f"{self.path}/_merges/{backup}"

    def _note(self, name: str) -> str:
        return f"{self.path}/_merges/{name}.json"


def _build_idempotency_marker(idempotency_key: str | int) -> dict:
    """Build a commit marker. Each load gets its own file; other merges share one to limit files."""
    name = (
        f"load-{quote(idempotency_key, safe='')}"
        if isinstance(idempotency_key, str)
        else "latest"
    )
    return {"receipt": name, "id": idempotency_key}
