"""Robot detection based on each client's deviation from typical client behavior."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE, floor_div
from footfall.functions.urls import is_asset, strip_query_and_fragment
from footfall.operators.events import filter_get_requests, is_get, filter_web_requests
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import sliding_top_n
from footfall.operators.windows import URL_WINDOWS
from footfall.session import materialize
from footfall.sources.feeds import ACCESS_EVENTS

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def score_clients(requests: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return ``requests``, an anomaly ``score``, ``is_robot`` and ``main_signal`` for each ``ip``.

    The baseline uses medians and quartiles across clients, so high-volume robots cannot skew it.
    The score is the non-negative distance from that baseline in standard deviations, counting only
    deviations in the direction typical of robots.
    """
    clients = materialize(_compute_client_features(requests))
    signals = _build_robot_signals(clients)
    quartiles = clients.agg(
        *[
            F.percentile_approx(value, [0.25, 0.5, 0.75])
            for value, _ in signals.values()
        ]
    ).first()
    z_scores = {}
    for (name, (value, min_stddev)), signal_quartiles in zip(
        signals.items(), quartiles, strict=True
    ):
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        stddev = max((q3 - q1) / _IQR_PER_STDDEV, min_stddev)
        z_scores[name] = F.greatest((value - median) / stddev, F.lit(0.0))
    score = F.sqrt(sum(F.col(name) ** 2 for name in z_scores))
    top_signal = F.greatest(
        *[
            F.struct(F.col(name).alias("excess"), F.lit(name).alias("name"))
            for name in z_scores
        ]
    )
    return clients.withColumns(z_scores).select(
        "ip",
        "requests",
        F.round(score, 6).alias("score"),
        (score >= threshold).alias("is_robot"),
        F.when(score > 0, top_signal["name"]).alias("main_signal"),
    )


def exclude_robots(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop requests from clients flagged as ``is_robot``."""
    return lookup_join(
        requests, scores.filter("is_robot").select("ip"), ["ip"], "left_anti"
    )


def _compute_client_features(requests: DataFrame) -> DataFrame:
    """Aggregate request features per IP.

    Request rates are measured per login name so that a shared gateway is not mistaken for a robot.
    """
    valid_requests = filter_web_requests(requests, "ip")
    minute_counts = valid_requests.groupBy(
        "ip", "user_id", floor_div(F.col("time_ms"), MINUTE)
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(~is_asset(strip_query_and_fragment(F.col("url")))).alias("pages"),
        F.count_if(~is_get()).alias("non_gets"),
    )
    ip_stats = minute_counts.groupBy("ip").agg(
        *[F.sum(name).alias(name) for name in ("requests", "pages", "non_gets")],
        F.max("requests").alias("busiest_minute"),
        (F.count("*") / F.count_distinct(F.struct("user_id"))).alias("active_minutes"),
    )
    return ip_stats.join(
        valid_requests.groupBy("ip").agg(F.count_distinct("url").alias("urls")), "ip"
    )


def _build_robot_signals(clients: DataFrame) -> dict[str, tuple[Column, float]]:
    """Map each signal name to its expression (high for robots) and minimum standard deviation."""
    requests = F.col("requests")
    avg_page_ratio, avg_non_get_ratio = clients.agg(
        F.avg(F.col("pages") / requests), F.avg(F.col("non_gets") / requests)
    ).first()

    def binomial_z_score(count_col: str, expected_ratio: float | None) -> Column:
        """Compute a binomial z-score, which discounts unusual ratios in small samples."""
        p = min(max(expected_ratio or 0.0, 0.01), 0.99)
        return (F.col(count_col) - p * requests) / F.sqrt(requests * p * (1 - p) + 1)

    return {
        "fast_bursts": (F.log("busiest_minute"), 0.3),
        "always_on": (F.log1p("active_minutes"), 0.3),
        "never_returns": (F.log(requests / (requests - F.col("urls") + 5)), 0.3),
        "skips_assets": (binomial_z_score("pages", avg_page_ratio), 1.0),
        "unusual_methods": (binomial_z_score("non_gets", avg_non_get_ratio), 1.0),
    }


def anomalous_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's anomaly score and strongest robot signal."""
    return score_clients(ACCESS_EVENTS.read(spark, data_dir))


def hot_urls_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per sliding window, excluding robot traffic."""
    requests = ACCESS_EVENTS.read(spark, data_dir)
    human_requests = exclude_robots(
        filter_get_requests(requests, "url"), score_clients(requests)
    )
    return sliding_top_n(human_requests, URL_WINDOWS, "url")
