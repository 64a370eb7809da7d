"""Site navigation metrics: entry and exit pages, page transitions, click depth and PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.urls import strip_query_and_fragment, path_prefix, path_segments
from footfall.operators.events import filter_not_null, is_get, filter_page_loads
from footfall.operators.graphs import page_rank, shortest_hops
from footfall.operators.joins import lookup_join
from footfall.operators.ordered import with_previous_values
from footfall.operators.ranking import DEFAULT_TOP, top_n
from footfall.operators.sessions import SESSION_GAP_MS, fragments, stitch
from footfall.sources.feeds import ACCESS_EVENTS

HOME_PAGE = "/"

_TIME_ORDER_COLUMNS = ["time_ms", "arrival_no"]


def count_transitions(requests: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count direct transitions between each pair of pages, excluding reloads."""
    page_load = F.struct("page", "time_ms")
    page_loads = with_previous_values(
        filter_page_loads(requests), ["ip"], _TIME_ORDER_COLUMNS, page_load
    )
    previous_load = F.col("previous")[0]
    return (
        page_loads.filter(_is_transition(previous_load, page_load, gap_ms))
        .groupBy(
            previous_load["page"].alias("from_page"), F.col("page").alias("to_page")
        )
        .agg(F.count("*").alias("moves"))
    )


def rank_routes(
    requests: DataFrame, n: int = DEFAULT_TOP, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return the top ``n`` two-step routes to each page, ranked by distinct ``clients``."""
    page_load = F.struct("page", "time_ms")
    page_loads = with_previous_values(
        filter_page_loads(requests), ["ip"], _TIME_ORDER_COLUMNS, page_load, reach=2
    )
    first = F.col("previous")[1]
    second = F.col("previous")[0]
    route = F.struct(
        first["page"].alias("first_page"), second["page"].alias("second_page")
    )
    routes = (
        page_loads.filter(
            _is_transition(first, second, gap_ms)
            & _is_transition(second, page_load, gap_ms)
        )
        .groupBy("page", route.alias("route"))
        .agg(F.count_distinct("ip").alias("clients"))
    )
    ranked = top_n(routes, ["page"], "route", n, score="clients")
    return ranked.select("page", "rk", "route.*", "clients")


def _is_transition(previous: Column, current: Column, gap_ms: int) -> Column:
    return (previous["page"] != current["page"]) & (
        current["time_ms"] - previous["time_ms"] <= gap_ms
    )


def _build_transition_graph(requests: DataFrame) -> DataFrame:
    return count_transitions(requests).toDF("source", "target", "weight")


def count_entries_and_exits(
    requests: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Count session entries, exits and bounces (sessions with one page load) per page."""
    page_loads = filter_page_loads(requests)
    page_load = F.struct("time_ms", "arrival_no", "page")
    session_fragments = fragments(
        page_loads,
        ["ip"],
        gap_ms,
        F.min(page_load).alias("first"),
        F.max(page_load).alias("last"),
        F.count("*").alias("loads"),
    )
    sessions = stitch(
        session_fragments,
        ["ip"],
        gap_ms,
        F.min("first")["page"].alias("entry"),
        F.max("last")["page"].alias("exit"),
        F.sum("loads").alias("loads"),
    )
    entry_exit_pages = sessions.unpivot("loads", ["entry", "exit"], "role", "page")
    is_entry = F.col("role") == "entry"
    return (
        entry_exit_pages.unionByName(
            page_loads.select("page"), allowMissingColumns=True
        )
        .groupBy("page")
        .agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if(F.col("role") == "exit").alias("exits"),
            F.count_if(is_entry & (F.col("loads") == 1)).alias("bounces"),
        )
        .withColumn("bounce_rate", F.try_divide("bounces", "entries"))
    )


def compute_click_depths(requests: DataFrame, start_page: str = HOME_PAGE) -> DataFrame:
    """Return the fewest observed transitions from ``start_page`` per page; null if unreachable."""
    pages = filter_page_loads(requests).select(F.col("page").alias("node")).distinct()
    hops = shortest_hops(
        _build_transition_graph(requests), pages.filter(F.col("node") == start_page)
    )
    return pages.join(hops, "node", "left").toDF("page", "depth")


def roll_up_paths(requests: DataFrame) -> DataFrame:
    """Count GET requests and distinct clients at or below each path prefix."""
    client_counts = (
        filter_not_null(requests.filter(is_get()), "url")
        .groupBy(strip_query_and_fragment(F.col("url")).alias("page"), "ip")
        .agg(F.count("*").alias("requests"))
        .withColumn("segments", path_segments(F.col("page")))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("segments"))))
    )
    return client_counts.groupBy(
        path_prefix(F.col("segments"), F.col("depth")).alias("path_prefix"),
        F.col("depth").cast("bigint").alias("depth"),
    ).agg(F.sum("requests").alias("requests"), F.count_distinct("ip").alias("clients"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transition's count and its share of the source page's outgoing transitions."""
    transitions = count_transitions(ACCESS_EVENTS.read(spark, data_dir))
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("leaving")
    )
    share = (F.col("moves") / F.col("leaving")).alias("share")
    return lookup_join(transitions, outgoing_totals, ["from_page"]).select(
        *transitions.columns, share
    )


def routes_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five two-step routes to each page, ranked by distinct clients."""
    return rank_routes(ACCESS_EVENTS.read(spark, data_dir))


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits, bounces and bounce rate for each page."""
    return count_entries_and_exits(ACCESS_EVENTS.read(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the transition graph, to complement ranking by request count."""
    return page_rank(_build_transition_graph(ACCESS_EVENTS.read(spark, data_dir))).toDF(
        "page", "score"
    )


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's click depth from the home page, based on observed transitions."""
    return compute_click_depths(ACCESS_EVENTS.read(spark, data_dir))


def url_tree_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests and distinct clients over the URL path hierarchy."""
    return roll_up_paths(ACCESS_EVENTS.read(spark, data_dir))
