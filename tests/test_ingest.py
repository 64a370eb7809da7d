"""Tests for reading and ingesting text files. All lines, including malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from footfall import session
from footfall.plans.ingest import replay
from footfall.plans.ingest.loading import get_event_table, ingest_lines, read_quarantine
from footfall.plans.ingest.replay import replay_quarantine, tidy_shop_line
from footfall.sources.formats import (
    LOG_LINE_FORMAT,
    SHOP_LINE_FORMAT,
    select_valid_rows,
)
from footfall.sources.text import TextFiles
from tests.support import T0, LandingZone, create_df, collect_sorted_rows, settings


@pytest.fixture
def shop_files(tmp_path):
    landing_zone = LandingZone(tmp_path, "lines")
    landing_zone.drop_lines(
        [f"1,2,3,pv,{T0}", "1,2", f"+4,005,6,buy,{T0 + 86_400},extra"]
    )
    return TextFiles(str(landing_zone.folder))


@pytest.mark.parametrize("broadcast_limit", [1, 1000])
def test_lines_are_numbered_across_files_and_splits(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", broadcast_limit)
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 901)]
    (tmp_path / "c.log").write_text("\n".join(lines[600:]) + "\n")
    (tmp_path / "b.log.gz").write_bytes(
        gzip.compress(("\n".join(lines[100:600]) + "\n").encode())
    )
    (tmp_path / "a.log").write_bytes(("\r\n".join(lines[:100]) + "\r\n").encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_sorted_rows(TextFiles(str(tmp_path)).read(spark)) == list(
            enumerate(lines, start=1)
        )


def test_malformed_line_fails_load_without_writing_output(spark, tmp_path, shop_files):
    with pytest.raises(SparkRuntimeException, match=r"malformed line \(short\): 1,2"):
        ingest_lines(
            spark, shop_files, SHOP_LINE_FORMAT, str(tmp_path / "out"), load="a"
        )
    assert not list((tmp_path / "out").rglob("*.parquet"))


def test_malformed_lines_can_be_dropped(spark, tmp_path, shop_files):
    output_dir = tmp_path / "out"
    events_df = ingest_lines(
        spark,
        shop_files,
        SHOP_LINE_FORMAT,
        str(output_dir),
        load="a",
        on_malformed="drop",
    )
    assert collect_sorted_rows(events_df.drop("event_time")) == [
        (1, 1, 2, 3, "pv", T0),
        (3, 4, 5, 6, "buy", T0 + 86_400),
    ]
    partitions = sorted(path.name for path in output_dir.glob("*/event_date=*"))
    assert partitions == ["event_date=2024-01-01", "event_date=2024-01-02"]
    assert not (output_dir / "quarantine").exists()


def test_rerun_is_idempotent_and_new_load_appends(spark, tmp_path, shop_files):
    def run_load(load_name):
        output_dir = str(tmp_path / "out")
        events_df = ingest_lines(
            spark,
            shop_files,
            SHOP_LINE_FORMAT,
            output_dir,
            load=load_name,
            on_malformed="quarantine",
        )
        return (
            events_df.count(),
            read_quarantine(spark, f"{output_dir}/quarantine").count(),
        )

    assert [run_load("monday"), run_load("monday"), run_load("tuesday")] == [
        (2, 1),
        (2, 1),
        (4, 2),
    ]


def test_log_timestamps_parse_as_utc_with_separate_offset_adjusted_column(spark):
    lines = [(f"h u - 17/05/2015:10:05:03 {zone} GET /a",) for zone in ("-0330", "UTC")]
    requests_df = select_valid_rows(
        LOG_LINE_FORMAT.parse(create_df(spark, lines, "raw_line STRING"))
    )
    assert collect_sorted_rows(requests_df.select("ts_ms", "zoned_ts_ms")) == [
        (1_431_857_103_000, 1_431_857_103_000 + 210 * 60_000),
        (1_431_857_103_000, None),
    ]


def read_arrival_numbers(spark, output_dir):
    events_df = get_event_table(spark, SHOP_LINE_FORMAT, output_dir).read()
    dfs = events_df, read_quarantine(spark, f"{output_dir}/quarantine")
    return [
        [arrival_no for (arrival_no,) in collect_sorted_rows(df.select("arrival_no"))]
        for df in dfs
    ]


def test_reload_removes_stale_rows_and_arrival_numbers_are_unique_across_loads(
    spark, tmp_path
):
    def run_load(load_name, *lines):
        (tmp_path / "lines.log").write_text("".join(f"{line}\n" for line in lines))
        source = TextFiles(str(tmp_path / "lines.log"))
        output_dir = str(tmp_path / "out")
        ingest_lines(
            spark,
            source,
            SHOP_LINE_FORMAT,
            output_dir,
            load=load_name,
            on_malformed="quarantine",
        )
        return read_arrival_numbers(spark, output_dir)

    valid_line = f"1,2,3,pv,{T0}"
    assert run_load("day: 1", valid_line, "1,2,3,pv,0", "broken") == [[1, 2], [3]]
    assert run_load("day: 2", valid_line, "broken") == [
        [1, 2, 10**13 + 1],
        [3, 10**13 + 2],
    ]
    assert run_load("day: 1", valid_line, valid_line, valid_line) == [
        [1, 2, 3, 10**13 + 1],
        [10**13 + 2],
    ]


def test_quarantine_replay_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    raw_lines = [
        f"1,2,3,pv,{T0}",
        f' "1";2 ;3;pv;{T0}999;x',
        "1,2,3,pv,123456789012",
        "1;2",
    ]
    lines_df = create_df(
        spark, list(enumerate(raw_lines, 1)), "arrival_no BIGINT, raw_line STRING"
    )
    output_dir = str(tmp_path)
    ingest_lines(
        spark,
        lines_df,
        SHOP_LINE_FORMAT,
        output_dir,
        load="a",
        on_malformed="quarantine",
    )

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(replay, "write_quarantine", raise_connection_error)
        replay_quarantine(spark, output_dir, SHOP_LINE_FORMAT, tidy_shop_line, load="a")
    for _ in range(2):
        replay_quarantine(spark, output_dir, SHOP_LINE_FORMAT, tidy_shop_line, load="a")
        assert read_arrival_numbers(spark, output_dir) == [[1, 2], [3, 4]]
