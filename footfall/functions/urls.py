"""Extract paths and path prefixes from URLs, without decoding, case folding or normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions of the static assets that a browser fetches along with a page.
ASSET_EXTENSIONS = ("css", "js", "ico", "png", "jpg", "gif")


def strip_query_and_fragment(url: Column) -> Column:
    """Return the URL without its query string and fragment."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def is_asset(path: Column) -> Column:
    """Return whether the path has a static asset extension (ASCII case-insensitive)."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(ASSET_EXTENSIONS)})\z")


def path_segments(path: Column) -> Column:
    """Split a URL path into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")


def path_prefix(segments: Column, depth: Column) -> Column:
    """Build a path from the first ``depth`` segments; depth 0 returns ``/``."""
    return F.concat(F.lit("/"), F.array_join(F.slice(segments, 1, depth), "/"))
