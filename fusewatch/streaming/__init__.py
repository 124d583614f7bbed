"""Structured Streaming jobs: ingest, fusion, decisions, exports and live metrics.

``jobs`` composes the streams. ``keyed`` holds the few operators that keep state per key, in Spark's
state store. Outputs go through Spark's file sink, so a restart neither loses nor repeats rows.
"""
