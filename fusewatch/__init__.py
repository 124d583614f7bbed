"""fusewatch: threat-fusion analytics on Spark.

Threat messages from a topic are decoded and scored, joined as-of with camera
readings into a fused risk score, gated into incidents whenever a site's score
changes, and the incident log is analysed with running statistics, signals,
exports and summaries.  Every job is a DataFrame plan that runs in batch or as
a Structured Streaming query.
"""

__version__ = "0.1.0"
