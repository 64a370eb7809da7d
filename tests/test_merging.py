"""Check that merging synthetic logs matches a row-by-row reference and limits read amplification."""

import random

import pytest

from footfall.plans.servers.merging import get_late_request_log, run_merge_server_logs
from footfall.sources.feeds import SERVER_REQUESTS
from footfall.streaming.runner import Run
from tests.support import T0_MS, LandingZone, recorded_stages, collect_sorted_rows


def make_request(arrival_no, server, offset_ms):
    return (
        arrival_no,
        server,
        None,
        None if offset_ms is None else T0_MS + offset_ms,
        "GET",
        f"/{arrival_no}",
    )


def reference_merge(requests, disorder_ms):
    max_ts_by_server = {}
    watermark = float("-inf")
    buffered = []
    merged = []
    late = []

    def flush_buffer(until_ms, released_by):
        buffered.sort(key=lambda row: (row[3], row[0]))
        while buffered and buffered[0][3] <= until_ms:
            merged.append((*buffered.pop(0), len(merged) + 1, released_by))

    for row in requests:
        arrival_no, server, _, ts_ms, *_ = row
        if server is not None and ts_ms is not None:
            (late if ts_ms <= watermark else buffered).append(row)
            max_ts_by_server[server] = max(max_ts_by_server.get(server, ts_ms), ts_ms)
            watermark = max(watermark, min(max_ts_by_server.values()) - disorder_ms)
            flush_buffer(watermark, arrival_no)
    flush_buffer(float("inf"), None)
    return sorted(merged), late


def merge(spark, base_dir, batches, disorder_ms):
    landing_zone = LandingZone(base_dir, SERVER_REQUESTS.name)
    config = Run(str(base_dir / "output"))
    for batch in batches:
        landing_zone.drop_rows(batch)
    requests_df = SERVER_REQUESTS.stream(spark, str(base_dir), files_per_batch=1)
    return (
        run_merge_server_logs(requests_df, config, disorder_ms),
        get_late_request_log(spark, config).read(),
    )


@pytest.mark.parametrize("disorder_ms, copies", [(0, 1), (1000, 2)])
def test_merge_handles_ties_nulls_duplicates_and_empty_batches(
    spark, tmp_path, disorder_ms, copies
):
    rng = random.Random(copies)

    def generate_requests(arrival_numbers):
        return [
            make_request(
                n, rng.randrange(1 + n // 70), 500 * (n // 2 + rng.randint(-12, 2))
            )
            for n in arrival_numbers
        ]

    invalid_requests = [
        make_request(200, None, 0),
        make_request(201, 0, None),
        make_request(202, None, None),
    ]
    stale_requests = [make_request(203, 0, 0), make_request(204, 1, 0)]
    batches = [
        [],
        generate_requests(range(200)),
        invalid_requests,
        stale_requests,
        generate_requests(range(205, 400)),
    ]
    batches = [[row for row in batch for _ in range(copies)] for batch in batches]
    merged_df, late_df = merge(spark, tmp_path, batches, disorder_ms)
    assert (
        collect_sorted_rows(merged_df),
        collect_sorted_rows(late_df),
    ) == reference_merge(sum(batches, []), disorder_ms)
    quarantined_df = spark.read.parquet(str(tmp_path / "output/quarantine")).drop(
        "batch_id"
    )
    assert collect_sorted_rows(quarantined_df) == batches[2]


@pytest.mark.parametrize("rows_per_time, most_reads", [(100, 16), (1, 28)])
def test_merge_read_amplification_is_bounded(
    spark, tmp_path, rows_per_time, most_reads
):
    requests = [make_request(n, n % 3, 100 * (n // rows_per_time)) for n in range(6000)]
    with recorded_stages(spark) as stages:
        merged_df, late_df = merge(spark, tmp_path, [requests], 100)
    assert (
        collect_sorted_rows(merged_df),
        collect_sorted_rows(late_df),
    ) == reference_merge(requests, 100)
    assert sum(stage.inputRecords() for stage in stages) < most_reads * len(requests)
