"""Threat feeds against the events of the estate: sites hit before a listing, and warnings in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fusewatch.plans.responses import url_host
from fusewatch.session import cut_lineage
from fusewatch.sources.feeds import listed_urls
from fusewatch.sources.topic import RECORD_ID, decode_records, is_valid_event


def listed_hosts(downloads: DataFrame) -> DataFrame:
    """One row per feed and host that it ever listed, with the first download that did."""
    hosts = listed_urls(downloads).withColumn("host", url_host(F.col("url"))).where(F.col("host") != "")
    return hosts.groupBy("feed_name", "host").agg(F.min(F.struct("fetched_at", "snapshot_id")).alias("first"))


def retro_hunt(fused: DataFrame, downloads: DataFrame) -> DataFrame:
    """Sites that a host had hit before any feed listed it, with the host's first listing.

    A busy host's events are split by Spark's skew join, and are summed up in every task before
    they are gathered by host and site.
    """
    first = listed_hosts(downloads).groupBy("host").agg(F.min(F.struct(
        F.col("first.fetched_at").alias("listed_at"), F.col("first.snapshot_id").alias("id"), "feed_name")).alias("l"))
    events = fused.select("site_id", "ts", "fused_raw", url_host(F.col("indicator")).alias("host"))
    early = events.join(first, "host").where(F.col("ts") < F.col("l.listed_at"))
    return (early.groupBy("host", "site_id").agg(
                F.any_value("l").alias("l"), F.min("ts").alias("first_hit_at"), F.max("ts").alias("last_hit_at"),
                F.count("*").alias("events"), F.max("fused_raw").alias("peak_score"))
            .select("host", "site_id", "l.listed_at", "l.feed_name", "first_hit_at", "last_hit_at", "events", "peak_score"))


def feed_early_warning(raw: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per feed: events whose host it had listed beforehand, how early, and what no other feed knew.

    An event was warned of by one feed alone if the earliest listing by another feed came later.
    So each event meets one row per feed that lists its host, and no event is compared with others.
    """
    decoded = decode_records(raw)
    events = (decoded.where(is_valid_event(decoded))
              .select(*RECORD_ID, "ts", url_host(F.col("indicator")).alias("host"))
              .where(F.col("host") != "").dropDuplicates(RECORD_ID))
    events = cut_lineage(events.select("ts", "host"))
    listed = cut_lineage(listed_hosts(downloads).select("feed_name", "host", F.col("first.fetched_at").alias("since")))

    by_time = Window.partitionBy("host").orderBy("since", "feed_name")
    others = F.when(F.row_number().over(by_time) == 1, F.lead("since").over(by_time)).otherwise(
        F.min("since").over(by_time))
    met = events.join(listed.withColumn("others_since", others), "host")
    warned = F.col("since") <= F.col("ts")
    alone = warned & F.coalesce(F.col("others_since") > F.col("ts"), F.lit(True))
    lead = (F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(F.col("since").cast("timestamp"))) / F.lit(3.6e9)
    found = met.groupBy("feed_name").agg(
        F.count_if(warned).alias("warned"), F.count_if(alone).alias("only_warned"), F.count_if(~warned).alias("late"),
        F.avg(F.when(warned, lead)).alias("mean_lead_hours"))
    sizes = listed.groupBy("feed_name").agg(F.count("*").alias("hosts"))
    every = downloads.select("feed_name").distinct().join(sizes, "feed_name", "left").join(found, "feed_name", "left")
    none = F.lit(0).cast("bigint")
    return every.select("feed_name", F.coalesce("hosts", none).alias("hosts"),
                        F.lit(events.count()).cast("bigint").alias("events"),
                        *(F.coalesce(c, none).alias(c) for c in ("warned", "only_warned", "late")), "mean_lead_hours")
