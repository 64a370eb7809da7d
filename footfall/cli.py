"""The command line: live jobs, loads, backfills and the ready-made reports."""

from __future__ import annotations

import argparse
import datetime
from collections.abc import Callable, Collection, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from footfall import reports
from footfall.functions.time import HOUR, parse_duration
from footfall.operators.lateness import WEB_LOG_LATENESS, Lateness
from footfall.operators.ranking import DEFAULT_TOP
from footfall.operators.windows import ITEM_WINDOWS, URL_WINDOWS, Windows
from footfall.plans.ingest.loading import OnMalformed, ingest_lines
from footfall.plans.ingest.replay import replay_quarantine, tidy_shop_line
from footfall.plans.items.frequency import run_view_frequencies
from footfall.plans.items.history import backfill_item_rankings
from footfall.plans.items.live import run_hot_items
from footfall.plans.items.live_sql import run_hot_items_sql
from footfall.plans.lateness.live import (
    run_closed_item_rankings,
    run_too_late_requests,
    run_url_counts,
)
from footfall.plans.servers.merging import run_merge_server_logs
from footfall.plans.shoppers.live import (
    run_abandoned_carts,
    run_dedupe,
    run_view_purchase_pairs,
)
from footfall.plans.shoppers.profiles import UserProfiles
from footfall.plans.site.live import run_client_bursts, run_site_visits
from footfall.plans.traffic.estimates import run_visitor_estimates
from footfall.plans.traffic.live import (
    run_live_traffic,
    run_page_views,
    run_unique_visitors,
)
from footfall.plans.traffic.maintained import (
    hourly_traffic_table,
    run_daily_running_visitors,
)
from footfall.plans.traffic.partials import (
    run_merge_view_counts,
    run_merge_visitor_sets,
)
from footfall.plans.urls.history import backfill_url_rankings
from footfall.plans.urls.live import run_hot_urls
from footfall.plans.urls.revisions import run_url_revisions
from footfall.plans.urls.spikes import run_url_spikes
from footfall.plans.urls.updates import run_latest_counts, run_ranking_revisions
from footfall.session import build_session
from footfall.sources import feeds
from footfall.sources.formats import LOG_LINE_FORMAT, SHOP_LINE_FORMAT
from footfall.sources.text import TextFiles
from footfall.streaming.runner import Run

_PATHS = {
    "--input": "folder or pattern of input files",
    "--data": "folder of the stored feeds",
    "--output": "folder for everything that the job writes",
}
_LINE_FORMATS = {"shop": SHOP_LINE_FORMAT, "log": LOG_LINE_FORMAT}
_UPSERT_TABLES = {"hourly-traffic": hourly_traffic_table, "user-profiles": UserProfiles}
_FEED_JOBS = {
    "abandoned-carts": (feeds.BEHAVIOR_EVENTS, run_abandoned_carts),
    "client-bursts": (feeds.ACCESS_EVENTS, run_client_bursts),
    "closed-item-rankings": (feeds.BEHAVIOR_EVENTS, run_closed_item_rankings),
    "daily-running-visitors": (feeds.BEHAVIOR_EVENTS, run_daily_running_visitors),
    "dedupe": (feeds.BEHAVIOR_EVENTS, run_dedupe),
    "latest-url-counts": (feeds.URL_COUNT_UPDATES, run_latest_counts),
    "merge-server-logs": (feeds.SERVER_REQUESTS, run_merge_server_logs),
    "merge-view-counts": (feeds.VIEW_COUNT_PARTIALS, run_merge_view_counts),
    "merge-visitor-sets": (feeds.VISITOR_SETS, run_merge_visitor_sets),
    "ranking-revisions": (feeds.URL_COUNT_UPDATES, run_ranking_revisions),
    "site-visits": (feeds.ACCESS_EVENTS, run_site_visits),
    "too-late-requests": (feeds.ACCESS_EVENTS, run_too_late_requests),
    "url-counts": (feeds.ACCESS_EVENTS, run_url_counts),
    "url-spikes": (feeds.ACCESS_EVENTS, run_url_spikes),
    "view-frequencies": (feeds.BEHAVIOR_EVENTS, run_view_frequencies),
    "view-purchase-pairs": (feeds.BEHAVIOR_EVENTS, run_view_purchase_pairs),
    "visitor-estimates": (feeds.BEHAVIOR_EVENTS, run_visitor_estimates),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Durations are written like ``"5 minutes"``."""
    args = _build_parser().parse_args(argv)
    args.action(build_session(f"footfall {args.command}"), args)


def _hot_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the most viewed items of every sliding window, from shop lines."""
    run_hot_items(
        spark, _build_source(args), _run(args), Windows(args.size, args.slide), args.top
    )


def _hot_items_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the most viewed items in SQL, as a changelog of additions and retractions."""
    run_hot_items_sql(
        spark, _build_source(args), _run(args), Windows(args.size, args.slide), args.top
    )


def _hot_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the most requested URLs of every sliding window, revised for late requests."""
    windows = Windows(args.size, args.slide)
    lateness = Lateness(args.disorder, args.lateness)
    run_hot_urls(spark, _build_source(args), _run(args), windows, lateness, args.top)


def _url_revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every version of the URL rankings that is published."""
    windows = Windows(args.size, args.slide)
    lateness = Lateness(args.disorder, args.lateness)
    run_url_revisions(
        spark, _build_source(args), _run(args), windows, lateness, args.top
    )


def _live_traffic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each window's views and visitors as soon as time passes its end, from shop lines."""
    run_live_traffic(spark, _build_source(args), _run(args), args.size)


def _page_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the page views of every window, from shop lines."""
    run_page_views(spark, _build_source(args), _run(args), args.size)


def _unique_visitors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the distinct visitors of every window exactly, from shop lines."""
    run_unique_visitors(spark, _build_source(args), _run(args), args.size)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a stored feed, as its Parquet files arrive."""
    feed, job = _FEED_JOBS[args.name]
    job(feed.stream(spark, args.data, args.files_per_batch), _run(args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text files into a validated, typed table."""
    source = TextFiles(args.input)
    line_format = _LINE_FORMATS[args.format]
    ingest_lines(
        spark,
        source,
        line_format,
        args.output,
        load=args.load,
        on_malformed=args.malformed,
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair a load's quarantined shop lines, and move those that become valid to its events."""
    replay_quarantine(
        spark, args.output, SHOP_LINE_FORMAT, tidy_shop_line, load=args.load
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one load of typed shop events into a maintained table."""
    events = spark.read.schema(feeds.BEHAVIOR_EVENTS.schema).parquet(args.input)
    table = _UPSERT_TABLES[args.name](spark, args.output)
    table.apply(events, args.load)
    if not args.more_to_come:
        table.compact()


def _backfill_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the table of item rankings from stored events."""
    events = feeds.BEHAVIOR_EVENTS.read(spark, args.data)
    backfill_item_rankings(
        events, args.output, args.date, Windows(args.size, args.slide), args.top
    )


def _backfill_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the table of URL rankings from stored requests, late ones included."""
    requests = feeds.ACCESS_EVENTS.read(spark, args.data)
    windows = Windows(args.size, args.slide)
    backfill_url_rankings(requests, args.output, args.ends_between, windows, args.top)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on the stored feeds."""
    result = getattr(reports, args.name)(spark, args.data)
    if args.output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(args.output)


def _build_source(args: argparse.Namespace) -> TextFiles:
    return TextFiles(args.input, files_per_batch=args.files_per_batch)


def _run(args: argparse.Namespace) -> Run:
    return Run(
        args.output,
        every_ms=args.every,
        end_of_input=not args.more_to_come,
        max_delay_ms=args.max_delay,
        console=args.console,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", epilog='Durations look like "5 minutes".'
    )
    parser.set_defaults(max_delay=None, console=False)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(action: Callable[..., None], *paths: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for flag in paths:
            subparser.add_argument(flag, required=True, help=_PATHS[flag])
        return subparser

    def text_job(action: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = command(action, "--input", "--output")
        subparser.add_argument(
            "--console", action="store_true", help="also print the results"
        )
        _add_stream_options(subparser)
        return subparser

    for items in map(text_job, (_hot_items, _hot_items_sql)):
        _add_ranking_options(items, ITEM_WINDOWS)
        _add_max_delay_option(items)

    for urls in map(text_job, (_hot_urls, _url_revisions)):
        _add_ranking_options(urls, URL_WINDOWS)
        _add_duration_option(
            urls, "--disorder", "wait before firing", WEB_LOG_LATENESS.disorder_ms
        )
        _add_duration_option(
            urls, "--lateness", "revise for this long", WEB_LOG_LATENESS.allowed_ms
        )

    for traffic in map(text_job, (_page_views, _unique_visitors, _live_traffic)):
        _add_duration_option(traffic, "--size", "length of a window", HOUR)
        _add_max_delay_option(traffic)

    stream = command(_stream, "--data", "--output")
    _add_name_argument(stream, _FEED_JOBS)
    _add_stream_options(stream)
    _add_max_delay_option(stream)

    ingest = command(_ingest, "--input", "--output")
    ingest.add_argument("--format", choices=_LINE_FORMATS, required=True)
    ingest.add_argument(
        "--load", required=True, help="name of this input; a rerun replaces it"
    )
    ingest.add_argument("--malformed", choices=get_args(OnMalformed), default="fail")

    replay = command(_replay, "--output")
    replay.add_argument(
        "--load", required=True, help="name under which the lines were ingested"
    )

    upsert = command(_upsert, "--input", "--output")
    _add_name_argument(upsert, _UPSERT_TABLES)
    upsert.add_argument(
        "--load", required=True, help="name of this input; a rerun is skipped"
    )
    upsert.add_argument(
        "--more-to-come", action="store_true", help="leave the changes pending"
    )

    item_history = command(_backfill_items, "--data", "--output")
    item_history.add_argument(
        "--date", type=datetime.date.fromisoformat, help="only this date"
    )
    _add_ranking_options(item_history, ITEM_WINDOWS)

    url_history = command(_backfill_urls, "--data", "--output")
    url_history.add_argument(
        "--ends-between",
        type=int,
        nargs=2,
        metavar="EPOCH_MS",
        help="only these windows",
    )
    _add_ranking_options(url_history, URL_WINDOWS)

    report = command(_report, "--data")
    _add_name_argument(report, reports.__all__)
    report.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )
    return parser


def _add_name_argument(parser: argparse.ArgumentParser, names: Collection[str]) -> None:
    parser.add_argument(
        "name", choices=names, metavar="NAME", help="one of: %(choices)s"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_duration_option(
        parser, "--every", "keep running, and look for new files at this interval"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    parser.add_argument(
        "--more-to-come", action="store_true", help="leave open windows open"
    )


def _add_ranking_options(parser: argparse.ArgumentParser, windows: Windows) -> None:
    _add_duration_option(parser, "--size", "length of a window", windows.size_ms)
    _add_duration_option(
        parser, "--slide", "time between the starts of windows", windows.slide_ms
    )
    parser.add_argument(
        "--top", type=int, default=DEFAULT_TOP, help="places in a ranking"
    )


def _add_max_delay_option(parser: argparse.ArgumentParser) -> None:
    _add_duration_option(
        parser, "--max-delay", "finalise a window this long after its end"
    )


def _add_duration_option(
    parser: argparse.ArgumentParser,
    flag: str,
    purpose: str,
    default_ms: int | None = None,
) -> None:
    if default_ms is not None:
        purpose += f" (default: {default_ms // 1000} seconds)"
    parser.add_argument(
        flag, type=parse_duration, default=default_ms, help=purpose, metavar="TIME"
    )
