"""Models trained on the feeds: forecasting, scoring, segmentation and recommendations."""

# 2024-03-04 00:00 UTC in epoch seconds. The predictive reports train on data before this cutoff.
DEFAULT_CUTOFF_TS = 1_709_510_400
