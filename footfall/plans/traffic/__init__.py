"""Exact and approximate counts of page views and unique visitors."""
