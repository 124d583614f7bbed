"""Reviews of the response policy: lockdown spells, replays under other policies, campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fusewatch.functions.scoring import physical_risk, url_risk
from fusewatch.operators.ordered import CHUNK, running_total
from fusewatch.plans.incidents import attach_readings, decoded_once, fused_scored, with_indicator

#: Camera share in percent -> weights of the URL score and the camera score.
WEIGHTS = {20: (0.8, 0.2), 40: (0.6, 0.4), 60: (0.4, 0.6)}
ISOLATE_ABOVE = (30, 40, 50)
LOCKDOWN_ABOVE = (60, 70, 80)
#: The policy in force: camera percent, isolation and lockdown thresholds.
PRESENT = (40, 40, 70)

#: An event this much later than the host's previous one starts a new campaign.
QUIET_SECONDS = 24 * 3600


def lockdown_episodes(raw: DataFrame, readings: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Every spell a site spent in lockdown: its first event, its end, length, events and peak.

    A spell is a longest run of a site's events that score above the lockdown threshold. It ends
    with the site's next event, or is open (NULL) if there is none. Spells are numbered by a
    chunked running count and then aggregated, so a busy site is never ordered in one task.
    """
    threshold = F.lit(float(PRESENT[2]))
    decoded = decoded_once(raw)
    scored = fused_scored(decoded, readings, chunks=chunk_seconds, gate=True)
    locked = F.col("fused_raw") > threshold
    begins = locked & ~F.coalesce(F.col("_prev_score") > threshold, F.lit(False))
    rows = running_total(
        scored.select("site_id", "ts", "offset", "partition", "topic", "physical_score", "fused_raw",
                      "_prev_score", CHUNK),
        ["site_id"], ["ts", "offset", "partition"], F.col(CHUNK), begins.cast("int"), "spell")
    first = F.struct("ts", "offset", "partition", "topic", "physical_score")
    spells = rows.where(F.col("spell") > 0).groupBy("site_id", "spell").agg(
        F.min(F.when(locked, first)).alias("first"), F.min(F.when(~locked, F.col("ts"))).alias("ended_at"),
        F.count_if(locked).alias("events"), F.max(F.when(locked, F.col("fused_raw"))).alias("peak_score"))

    def micros(ts: Column) -> Column:
        return F.unix_micros(ts.cast("timestamp"))

    spells = with_indicator(spells.select("*", "first.topic", "first.partition", "first.offset"), decoded)
    return spells.select(
        "site_id", "partition", "offset", "indicator", "first.physical_score",
        F.col("first.ts").alias("started_at"), "ended_at",
        ((micros(F.col("ended_at")) - micros(F.col("first.ts"))) / F.lit(1e6)).alias("seconds"),
        "events", "peak_score")


def _policy_scores(event: Column, reading: Column) -> Column:
    """The fused score under each of ``WEIGHTS``."""
    url = url_risk(event["confidence"], event["type"]).cast("double")
    camera = physical_risk(reading["person_count"]).cast("double")
    return F.array(*(F.lit(u) * url + F.lit(c) * camera for u, c in WEIGHTS.values()))


def policy_backtest(raw: DataFrame, readings: DataFrame, chunk_seconds: int | None = None) -> DataFrame:
    """Incidents by action per site under every policy, and how many events change their action.

    One scan scores each event and its predecessor under all weights. Events are then counted by
    the thresholds that they exceed, and only those few counts per site meet the policies.
    """
    cuts = [*ISOLATE_ABOVE, *LOCKDOWN_ABOVE]

    def level(score: Column) -> Column:
        return sum(((score > F.lit(float(c))).cast("int") for c in cuts), F.lit(0))

    def action(passed: Column, isolate: int, lockdown: int) -> Column:
        return F.when(passed > cuts.index(lockdown), 2).when(passed > cuts.index(isolate), 1).otherwise(0)

    rows = attach_readings(decoded_once(raw), readings, chunks=chunk_seconds, gate=True, scorer=_policy_scores)
    now = action(level(F.col("_score")[list(WEIGHTS).index(PRESENT[0])]), *PRESENT[1:])
    variants = []
    for i, percent in enumerate(WEIGHTS):
        score, before = F.col("_score")[i], F.col("_prev_score")[i]
        variants.append(F.struct(F.lit(percent).alias("camera_percent"), level(score).alias("level"),
                                 (before.isNull() | (score != before)).alias("kept")))
    counts = (rows.select("site_id", now.alias("now"), F.explode(F.array(*variants)).alias("v"))
              .groupBy("site_id", "now", "v.camera_percent", "v.level", "v.kept").agg(F.count("*").alias("events")))
    policies = F.array(*(F.struct(F.lit(i).alias("isolate_above"), F.lit(k).alias("lockdown_above"),
                                  action(F.col("level"), i, k).alias("action"))
                         for i in ISOLATE_ABOVE for k in LOCKDOWN_ABOVE))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("events")).otherwise(0))

    kept, act = F.col("kept"), F.col("action")
    return (counts.select("*", F.explode(policies).alias("p")).select("*", "p.*")
            .groupBy("camera_percent", "isolate_above", "lockdown_above", "site_id").agg(
                total(kept).alias("incidents"), total(kept & (act == 2)).alias("lockdowns"),
                total(kept & (act == 1)).alias("isolations"), total(kept & (act == 0)).alias("alerts"),
                total(act != F.col("now")).alias("changed")))


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user and port; empty if there is none."""
    place = F.regexp_extract(url, r"(?s)^.*?://([^/?#\s\p{Z}\x1C-\x1F\x85]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(place, "^.*@", ""), ":[0-9]+$", ""))


def threat_campaigns(fused: DataFrame) -> DataFrame:
    """Hosts that hit at least two sites with no quiet day between, one row per campaign.

    Events of one calendar day always belong to one campaign, so events are first counted per
    host, day and site. Only a host's days are put in order, however many events it has.
    """
    daily = (fused.withColumn("host", url_host(F.col("indicator"))).where(F.col("host") != "")
             .groupBy("host", F.to_date("ts").alias("day"), "site_id").agg(
                 F.min(F.struct("ts", "partition", "offset", "site_id")).alias("first"), F.max("ts").alias("last"),
                 F.count("*").alias("events"), F.max("fused_raw").alias("peak")))
    days = daily.groupBy("host", "day").agg(F.min("first.ts").alias("begin"), F.max("last").alias("end"))
    order = Window.partitionBy("host").orderBy("day")
    quiet = (F.unix_micros(F.col("begin").cast("timestamp"))
             - F.unix_micros(F.lag("end").over(order).cast("timestamp"))) > QUIET_SECONDS * 1_000_000
    days = days.withColumn("new", F.coalesce(quiet.cast("int"), F.lit(0)))
    days = days.select("host", "day", F.sum("new").over(order).alias("campaign"))
    return (daily.join(days, ["host", "day"]).groupBy("host", "campaign").agg(
                F.min("first").alias("first"), F.max("last").alias("ended_at"),
                F.count_distinct("site_id").alias("sites"), F.sum("events").alias("events"),
                F.max("peak").alias("peak_score"))
            .where(F.col("sites") >= 2)
            .select("host", F.col("first.ts").alias("started_at"), "ended_at",
                    F.col("first.site_id").alias("first_site_id"), "sites", "events", "peak_score"))
