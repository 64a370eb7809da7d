"""Public entry points for all built-in jobs.

Each job takes ``(spark, data_dir)``, reads the stored feeds in ``data_dir`` with default settings
and returns a DataFrame. The module that defines it also provides a configurable version that
accepts DataFrames, output paths and parameters.
"""

from footfall.plans.ingest.loading import (
    ingest_access_log,
    ingest_behavior,
    malformed_line_quarantine,
)
from footfall.plans.ingest.quality import feed_quality_report
from footfall.plans.ingest.replay import quarantine_replay
from footfall.plans.items.concentration import (
    custom_window_aggregate,
    custom_window_rows,
)
from footfall.plans.items.frequency import stream_custom_windows
from footfall.plans.items.history import (
    hot_items_backfill,
    item_leaderboard_report,
    item_window_counts,
    leaderboard_streaks,
)
from footfall.plans.items.live import hot_items, hot_items_max_delay
from footfall.plans.items.live_sql import hot_items_sql
from footfall.plans.items.variations import (
    hot_items_by_visitors,
    hot_items_per_category,
    item_hourly_ranks,
    trending_items,
)
from footfall.plans.lateness.audits import (
    approx_lag_percentiles,
    late_count_corrections,
    late_data_rank_impact,
    lateness_budget,
    lateness_classes,
    traffic_closed_hours,
)
from footfall.plans.lateness.live import (
    hot_items_closed_windows,
    too_late_requests,
    url_counts_allowed_lateness,
)
from footfall.plans.models.forecast import category_traffic_forecast
from footfall.plans.models.propensity import purchase_propensity
from footfall.plans.models.recommendations import item_recommendations
from footfall.plans.models.robots import anomalous_clients, hot_urls_without_robots
from footfall.plans.models.segments import user_segments
from footfall.plans.servers.clocks import fast_clock_clients
from footfall.plans.servers.merging import stream_merge_server_logs
from footfall.plans.shoppers.journeys import (
    conversion_by_hot_rank,
    conversion_funnel,
    purchase_attribution,
    user_sessions,
)
from footfall.plans.shoppers.live import (
    custom_keyed_timeouts,
    stream_dedupe_behavior,
    stream_view_purchase_pairs,
)
from footfall.plans.shoppers.profiles import user_profile_upsert
from footfall.plans.site.identities import visitor_identities
from footfall.plans.site.live import stream_client_bursts, stream_site_visits
from footfall.plans.site.navigation import (
    click_depth,
    landing_page_bounces,
    page_importance,
    page_transitions,
    routes_to_pages,
    url_tree_traffic,
)
from footfall.plans.traffic.audience import (
    hourly_traffic_overview,
    peak_concurrent_visitors,
    sliding_unique_visitors,
    traffic_rollup,
)
from footfall.plans.traffic.estimates import (
    approx_audience_overlap,
    approx_heavy_items,
    approx_sliding_clients,
    approx_unique_visitors,
    approx_visitor_rollup,
)
from footfall.plans.traffic.growth import daily_audience_growth, retention_cohorts
from footfall.plans.traffic.live import live_hourly_traffic, page_views, unique_visitors
from footfall.plans.traffic.maintained import (
    hourly_traffic_upsert,
    stream_daily_running_visitors,
)
from footfall.plans.traffic.partials import (
    merge_view_counts,
    merge_visitor_sets,
    running_window_sum,
    salted_traffic_partials,
)
from footfall.plans.urls.history import custom_row_ranking, hot_urls_backfill
from footfall.plans.urls.live import hot_urls
from footfall.plans.urls.revisions import hot_urls_revisions
from footfall.plans.urls.spikes import stream_url_spikes
from footfall.plans.urls.updates import (
    latest_url_counts,
    url_leaderboard_report,
    url_ranking_changelog,
    url_ranking_revisions,
)

__all__ = [
    "anomalous_clients",
    "approx_audience_overlap",
    "approx_heavy_items",
    "approx_lag_percentiles",
    "approx_sliding_clients",
    "approx_unique_visitors",
    "approx_visitor_rollup",
    "category_traffic_forecast",
    "click_depth",
    "conversion_by_hot_rank",
    "conversion_funnel",
    "custom_keyed_timeouts",
    "custom_row_ranking",
    "custom_window_aggregate",
    "custom_window_rows",
    "daily_audience_growth",
    "fast_clock_clients",
    "feed_quality_report",
    "hot_items",
    "hot_items_backfill",
    "hot_items_by_visitors",
    "hot_items_closed_windows",
    "hot_items_max_delay",
    "hot_items_per_category",
    "hot_items_sql",
    "hot_urls",
    "hot_urls_backfill",
    "hot_urls_revisions",
    "hot_urls_without_robots",
    "hourly_traffic_overview",
    "hourly_traffic_upsert",
    "ingest_access_log",
    "ingest_behavior",
    "item_hourly_ranks",
    "item_leaderboard_report",
    "item_recommendations",
    "item_window_counts",
    "landing_page_bounces",
    "late_count_corrections",
    "late_data_rank_impact",
    "lateness_budget",
    "lateness_classes",
    "latest_url_counts",
    "leaderboard_streaks",
    "live_hourly_traffic",
    "malformed_line_quarantine",
    "merge_view_counts",
    "merge_visitor_sets",
    "page_importance",
    "page_transitions",
    "page_views",
    "peak_concurrent_visitors",
    "purchase_attribution",
    "purchase_propensity",
    "quarantine_replay",
    "retention_cohorts",
    "routes_to_pages",
    "running_window_sum",
    "salted_traffic_partials",
    "sliding_unique_visitors",
    "stream_client_bursts",
    "stream_custom_windows",
    "stream_daily_running_visitors",
    "stream_dedupe_behavior",
    "stream_merge_server_logs",
    "stream_site_visits",
    "stream_url_spikes",
    "stream_view_purchase_pairs",
    "too_late_requests",
    "traffic_closed_hours",
    "traffic_rollup",
    "trending_items",
    "unique_visitors",
    "url_counts_allowed_lateness",
    "url_leaderboard_report",
    "url_ranking_changelog",
    "url_ranking_revisions",
    "url_tree_traffic",
    "user_profile_upsert",
    "user_segments",
    "user_sessions",
    "visitor_identities",
]
