"""Test helpers for writing small feeds and comparing results against reference SQL."""

import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LONG, _TEXT = pa.int64(), pa.string()
_LINE_COLUMNS = {"arrival_no": _LONG, "raw_line": _TEXT}
FEED_COLUMNS = {
    "behavior_events": {
        "arrival_no": _LONG,
        "user_id": _LONG,
        "item_id": _LONG,
        "category_id": pa.int32(),
        "behavior": _TEXT,
        "ts": _LONG,
    },
    "access_events": {
        "arrival_no": _LONG,
        "ip": _TEXT,
        "user_id": _TEXT,
        "ts_ms": _LONG,
        "http_method": _TEXT,
        "url": _TEXT,
    },
    "server_requests": {
        "arrival_no": _LONG,
        "server_id": _LONG,
        "ip": _TEXT,
        "ts_ms": _LONG,
        "http_method": _TEXT,
        "url": _TEXT,
    },
    "behavior_lines": _LINE_COLUMNS,
    "access_lines": _LINE_COLUMNS,
    "url_count_updates": {
        "update_no": _LONG,
        "url": _TEXT,
        "window_end": _LONG,
        "cnt": _LONG,
        "revision": _LONG,
    },
    "visitor_sets": {
        "set_no": _LONG,
        "window_end": _LONG,
        "salt": pa.int32(),
        "users": pa.list_(_LONG),
    },
    "view_count_partials": {
        "partial_no": _LONG,
        "window_end": _LONG,
        "salt": pa.int32(),
        "cnt": _LONG,
    },
}

# 2024-01-01 00:00:00 UTC.
T0 = 1_704_067_200
T0_MS = T0 * 1000


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that actions do not need a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_parquet(path, feed, rows):
    columns = FEED_COLUMNS[feed]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_feeds(data_dir, **feeds):
    """Write all feeds, empty by default. Rows are reversed so jobs cannot rely on file order."""
    for feed in FEED_COLUMNS:
        write_parquet(
            Path(data_dir) / f"{feed}.parquet", feed, feeds.get(feed, [])[::-1]
        )
    return str(data_dir)


class LandingZone:
    """An input directory that simulates a feed's files arriving in sequence."""

    def __init__(self, parent_dir, feed):
        self.feed = feed
        self.folder = Path(parent_dir) / f"{feed}.parquet"
        self.folder.mkdir(parents=True)
        self.files = 0

    def drop_rows(self, rows):
        with self._next_file("parquet") as path:
            write_parquet(path, self.feed, rows[::-1])

    def drop_lines(self, lines):
        with self._next_file("log") as path:
            path.write_bytes("".join(f"{line}\n" for line in lines).encode())

    @contextmanager
    def _next_file(self, suffix):
        self.files += 1
        path = self.folder / f"part-{self.files:03d}.{suffix}"
        yield path
        os.utime(path, (T0 + self.files, T0 + self.files))


def delete_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash just before the batch commits."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the feeds in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for feed in FEED_COLUMNS:
            connection.sql(
                f"CREATE VIEW {feed} AS SELECT * FROM '{data_dir}/{feed}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps as microseconds."""
    columns = [
        (
            column.cast(_LONG) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in _as_arrow(table).columns
    ]

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(zip(*columns, strict=True), key=sort_key)


def assert_tables_equal(result, expected):
    """Assert that columns, types and rows match, allowing a small tolerance for floats only."""
    actual = _as_arrow(result)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-15)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with Spark's metrics for each stage the block ran."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []

    def run_marker_stage():
        rdd = spark.sparkContext.parallelize([0], 1)
        return rdd.map(lambda _: TaskContext.get().stageId()).collect()[0]

    start_id = run_marker_stage()
    yield stages
    end_id = run_marker_stage()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, range(start_id + 1, end_id)
    )
    stages.extend(map(jvm_context.statusStore().lastStageAttempt, stage_ids))
