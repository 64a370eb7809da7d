"""End-to-end CLI tests using synthetic shop and log lines."""

import json

import pytest

from footfall import reports
from footfall.cli import main
from footfall.plans import get_report_sql
from tests.support import (
    T0,
    T0_MS,
    LandingZone,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)

SHOP_LINES = [
    f"1,101,10,pv,{T0}",
    f"2,101,10,pv,{T0 + 60}",
    f"2,102,10,pv,{T0 + 70}",
    "broken",
]
LOG_LINES = [
    f"10.0.0.1 - - 01/01/2024:00:00:{second} +0000 GET {url}"
    for second, url in [
        ("01", "/a"),
        ("14", "/b"),
        ("02", "/a"),
        ("15", "/b"),
        ("03", "/a"),
    ]
]


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run(name, lines, *options):
        landing_zone = LandingZone(tmp_path, "lines")
        landing_zone.drop_lines(lines)
        main(
            [
                name,
                "--input",
                str(landing_zone.folder),
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        return capsys.readouterr().out

    return run


def test_hot_items_prints_leaderboards(command):
    options = [
        "--size",
        "10 minutes",
        "--slide",
        "5 minutes",
        "--top",
        "1",
        "--console",
    ]
    stdout = command("hot-items", SHOP_LINES, *options)
    assert [line for line in stdout.splitlines() if line.startswith("No")] == [
        f"No: 1\titemId: 101\tcount: 2\twindowEnd: {T0_MS + 300_000}",
        f"No: 1\titemId: 101\tcount: 2\twindowEnd: {T0_MS + 600_000}",
    ]


def test_hot_items_sql_prints_changelog(command):
    stdout = command("hot-items-sql", SHOP_LINES, "--slide", "1 hour", "--console")
    changes = [json.loads(line) for line in stdout.splitlines()]
    assert [(row["is_add"], row["rk"], row["item_id"]) for row in changes] == [
        (True, 1, 101),
        (True, 2, 102),
    ]


def test_hot_urls_applies_disorder_and_lateness_options(command):
    window_options = ["--size", "10 seconds", "--slide", "10 seconds"]
    lateness_options = ["--disorder", "2 seconds", "--lateness", "3 seconds"]
    stdout = command(
        "hot-urls", LOG_LINES, *window_options, *lateness_options, "--console"
    )
    assert [line for line in stdout.splitlines() if line.startswith("No")] == [
        f"No: 1\tpage: /a\tcount: 2\twindowEnd: {T0_MS + 10_000}",
        f"No: 1\tpage: /b\tcount: 2\twindowEnd: {T0_MS + 20_000}",
    ]


@pytest.mark.parametrize(
    "name, total", [("page-views", {"pv": 3}), ("unique-visitors", {"uv": 2})]
)
def test_traffic_jobs_print_totals(command, name, total):
    stdout = command(name, SHOP_LINES, "--size", "2 minutes", "--console")
    assert json.loads(stdout) == {"window_end": T0_MS + 120_000, **total}


def test_ingest_loads_events_table(spark, tmp_path, command):
    command("ingest", LOG_LINES, "--format", "log", "--load", "first")
    assert spark.read.parquet(str(tmp_path / "out/events")).count() == len(LOG_LINES)


@pytest.mark.parametrize(
    "words, table, report",
    [
        ("stream site-visits --data {}", "final", reports.stream_site_visits),
        ("backfill-items --data {}", "", reports.hot_items_backfill),
        ("backfill-urls --data {}", "", reports.hot_urls_backfill),
        (
            "upsert hourly-traffic --load all --input {}/behavior_events.parquet",
            "current",
            reports.hourly_traffic_upsert,
        ),
    ],
)
def test_commands_on_stored_feeds_match_reference_sql(
    spark, tmp_path, awkward_dir, words, table, report
):
    main(
        [*[arg.format(awkward_dir) for arg in words.split()], "--output", str(tmp_path)]
    )
    expected = run_sql(get_report_sql(report), awkward_dir)
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / table)).select(expected.column_names),
        expected,
    )


def test_report_writes_result(spark, tmp_path, empty_dir):
    main(
        [
            "report",
            "lateness_budget",
            "--data",
            empty_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))[-1] == (
        3600,
        0,
        0,
        0,
        0,
    )


def test_rejects_duration_without_unit(command):
    with pytest.raises(SystemExit):
        command("page-views", SHOP_LINES, "--size", "60")
