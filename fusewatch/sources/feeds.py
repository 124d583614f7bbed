"""Downloads of public threat URL feeds, split into lines and turned into messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusewatch.functions.text import split_feed_lines
from fusewatch.functions.timefmt import event_time_text

FEED_TYPE = "phishing"
FEED_CONFIDENCE = 0.85
HEAD_LINES = 3


def ok_downloads(downloads: DataFrame) -> DataFrame:
    """Downloads that succeeded (HTTP 200) and carry a body."""
    return downloads.where((F.col("status") == 200) & F.col("body").isNotNull())


def feed_lines(downloads: DataFrame) -> DataFrame:
    """One row per line of every successful download, blank lines kept in place."""
    return ok_downloads(downloads).select(
        "snapshot_id", "feed_name", "fetched_at",
        F.posexplode(split_feed_lines(F.col("body"))).alias("line_pos", "line")
    ).withColumn("line_pos", F.col("line_pos").cast("int"))


def feed_head(downloads: DataFrame, limit: int = HEAD_LINES) -> DataFrame:
    """The first ``limit`` lines of each successful download (sliced before exploding)."""
    return ok_downloads(downloads).select(
        "snapshot_id", "feed_name", "fetched_at",
        F.posexplode(F.slice(split_feed_lines(F.col("body")), 1, limit)).alias("line_pos", "line")
    ).withColumn("line_pos", F.col("line_pos").cast("int"))


def feed_messages(downloads: DataFrame, threat_type: str = FEED_TYPE,
                  confidence: float = FEED_CONFIDENCE, limit: int = HEAD_LINES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Threat messages of the feed heads: JSON text with timestamp, indicator, type, confidence.

    ``keep`` names further columns to pass through.
    """
    head = feed_head(downloads, limit)
    payload = F.struct(event_time_text(F.col("fetched_at")).alias("timestamp"),
                       F.col("line").alias("indicator"),
                       F.lit(threat_type).alias("type"),
                       F.lit(float(confidence)).alias("confidence"))
    return head.select("snapshot_id", "line_pos", F.to_json(payload).alias("value"), *keep)


def listed_urls(downloads: DataFrame) -> DataFrame:
    """Lines of successful downloads with their ``url``: without outer white space, neither empty nor a comment."""
    blank = r"[\s\p{Z}\x1C-\x1F\x85]+"
    lines = feed_lines(downloads).withColumn("url", F.regexp_replace("line", rf"^{blank}|{blank}\z", ""))
    return lines.where((F.col("url") != "") & ~F.startswith("url", F.lit("#")))


def blocklist(downloads: DataFrame) -> DataFrame:
    """Every URL ever listed: first and last seen, downloads, feeds, and feeds that list it now.

    A feed's current list is its newest download with a URL, so a failed or empty download
    delists nothing. Lines are counted per download, then per feed, then per URL, so a URL that all
    downloads repeat is never gathered in one task.
    """
    urls = listed_urls(downloads)
    listed = urls.groupBy("url", "feed_name", "snapshot_id", "fetched_at").agg(F.count("*").alias("_lines"))
    current = urls.groupBy("feed_name").agg(
        F.max(F.struct("fetched_at", "snapshot_id")).alias("newest")).select(
        "feed_name", F.col("newest.snapshot_id").alias("current"))
    by_feed = (listed.join(current, "feed_name").groupBy("url", "feed_name").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count("*").alias("n"),
        F.max((F.col("snapshot_id") == F.col("current")).cast("int")).alias("now")))
    return by_feed.groupBy("url").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.sum("n").alias("downloads"),
        F.count("*").alias("feeds"), F.sum("now").alias("active_feeds"))
