"""Clickstream and ad-click analytics on Spark DataFrames and Structured Streaming.

Batch jobs read the user action log: category rankings, top sessions per
category, page-flow conversion and page dwell time.  Ad jobs read the raw
ad-click topic: decoding, click-fraud detection and gating, running click
counts, per-area top ads and a sliding click trend, in batch and streaming
forms that share one implementation.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
