"""SparkSession setup and utilities shared by all jobs."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import footfall
from footfall.files import HadoopFileSystem

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs each micro-batch up to a second.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch can need more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session without the web UI. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder on shared storage"
            )
        shared_dir = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage, for output with no caller-specified location."""
    return f"{get_shared_dir(spark)}/footfall/{name}-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Make footfall importable on the session's Python workers, even if not installed there."""
    package_dir = Path(footfall.__file__).parent
    # If the package is not a directory, it is a --py-files archive that workers already receive.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/footfall-{uuid.uuid4().hex}.zip"
    HadoopFileSystem(spark).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def materialize(df: DataFrame, supersedes: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to shared storage and reread it, to truncate lineage and survive executor loss.

    The optimizer plans a written table using its actual size. ``checkpoint()`` would propagate the
    old size estimate, which repeated self-joins multiply until just computing it takes minutes.

    In iterative jobs, ``supersedes`` is an earlier result of this function that will not be read
    again. Its files are deleted.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    if supersedes is not None:
        delete_materialized(supersedes)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def delete_materialized(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result that will not be read again."""
    HadoopFileSystem(df.sparkSession).remove(_materialized_paths.pop(df))


def materialize_with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but every later action also sees the same partitions and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Collect a narrow DataFrame and add a broadcast hint, unless it exceeds the row limit."""
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions, and unpersist it on exit."""
    # Without this setting, even a tiny cached DataFrame keeps all of its shuffle partitions.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_settings(df.sparkSession, coalesce_conf):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` that the user has not set, and unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
