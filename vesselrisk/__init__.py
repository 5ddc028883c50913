"""Vessel-risk analytics on Spark.

Finds unusual fishing-vessel behaviour around marine protected areas: zones every vessel
event against protected-area polygons, builds per-vessel features, scores vessels with
explainable rules plus an isolation forest, scores protected areas, counts hotspot cells
and serves an anomaly feed.  Every job is a DataFrame plan over all regions at once.

Scores are leads for review, not findings of wrongdoing.
"""

__all__ = ["schemas", "session"]
