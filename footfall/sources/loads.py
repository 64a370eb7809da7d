"""Split a stored feed into incremental loads."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_loads(feed: DataFrame, num_loads: int = 3) -> dict[str, DataFrame]:
    """Split the feed into consecutive, equal-width ``arrival_no`` ranges, keyed by load name.

    Each load is named after its range, so the same feed produces the same loads after a restart.
    """
    first, last = feed.agg(F.min("arrival_no"), F.max("arrival_no")).first()
    if first is None:
        return {}
    bounds = [
        first + (last + 1 - first) * index // num_loads
        for index in range(num_loads + 1)
    ]
    return {
        f"arrivals_{start}_to_{stop - 1}": feed.filter(
            F.col("arrival_no").between(start, stop - 1)
        )
        for start, stop in pairwise(bounds)
        if start < stop
    }
