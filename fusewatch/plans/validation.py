"""Checks of what the scores rest on: the forecast, the person detector, and attacks with people on site."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusewatch.functions.scoring import physical_risk
from fusewatch.inference.detection import Detector, bright_blob_detector, count_people
from fusewatch.operators.ordered import id_chunk, running_total
from fusewatch.operators.series import WARM_UP
from fusewatch.plans.dashboard import LOG_CHUNK_IDS, site_recent
from fusewatch.session import cut_lineage
from fusewatch.sources.camera import usable_readings
from fusewatch.sources.topic import RECORD_ID, decode_records, is_valid_event

#: Attacks are compared with people up to this many hours before and after.
MAX_LAG_HOURS = 24


def forecast_backtest(log: DataFrame, chunk_ids: int = LOG_CHUNK_IDS) -> DataFrame:
    """Mean error per site of the forecast, of the last score and of the mean so far, as guesses of the next score.

    Rows within the warm-up and a site's last row are no tests. A row meets its successor by
    position in a plain join, so a busy site is never put in order in one task.
    """
    recent = site_recent(log, chunk_ids).select("site_id", "seq", "n", "fused_score", "forecast")
    rows = cut_lineage(running_total(recent, ["site_id"], ["seq"], id_chunk(F.col("seq"), chunk_ids),
                                     F.col("fused_score"), "total"))
    following = rows.select("site_id", (F.col("n") - 1).alias("n"), F.col("fused_score").alias("next_score"))
    tests = rows.where(F.col("n") >= WARM_UP).join(following, ["site_id", "n"])

    def error(guess: Column) -> Column:
        return F.round(F.avg(F.abs(guess - F.col("next_score"))), 6)

    return tests.groupBy("site_id").agg(
        F.count("*").alias("tests"), error(F.col("forecast")).alias("forecast_error"),
        error(F.col("fused_score")).alias("repeat_error"), error(F.col("total") / F.col("n")).alias("average_error"))


def hand_counts(labels: DataFrame) -> DataFrame:
    """The newest usable hand count of every frame, as ``people``."""
    return (labels.where(F.col("person_count") >= 0).groupBy("path")
            .agg(F.max_by("person_count", F.struct("labelled_at", "label_id")).alias("people")))


def detector_accuracy(frames: DataFrame, labels: DataFrame,
                      detector_factory: Callable[[], Detector] = bright_blob_detector) -> DataFrame:
    """How often and how far the detector is off, by the number of people counted by hand.

    Only frames with a hand count are given to the detector. Frames that it can't read are left out.
    """
    labelled = frames.where(F.col("length") > 0).join(hand_counts(labels), "path")
    counted = count_people(labelled, detector_factory, keep=("people",)).where(F.col("person_count").isNotNull())
    off = F.col("person_count") - F.col("people")
    return counted.groupBy("people").agg(
        F.count("*").alias("frames"), F.count_if(off == 0).alias("exact"), F.count_if(off < 0).alias("too_low"),
        F.count_if(off > 0).alias("too_high"), F.avg("person_count").alias("mean_count"),
        F.avg(F.col("physical_score").cast("double") - physical_risk(F.col("people")).cast("double"))
        .alias("mean_score_error"))


def cyber_physical_correlation(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Correlation per site of hourly people with hourly attacks up to a day earlier and later.

    Hours run from the first to the last valid event of any site. Hours without an attack count as
    0, hours without a person count are left out. Both inputs are reduced to hours before they meet.
    """
    def hour(ts: str) -> Column:
        return F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / 3600)

    decoded = decode_records(raw)
    events = decoded.where(is_valid_event(decoded)).select(*RECORD_ID, "site_id", hour("ts").alias("hour"))
    attacks = cut_lineage(events.dropDuplicates(RECORD_ID).groupBy("site_id", "hour").agg(F.count("*").alias("attacks")))
    first, last = attacks.agg(F.min("hour"), F.max("hour")).first()

    people = usable_readings(readings).groupBy("site_id", hour("ts").alias("at")).agg(F.max("person_count").alias("people"))
    people = people.join(attacks.select("site_id").distinct(), "site_id", "left_semi")
    lags = F.explode(F.sequence(F.lit(-MAX_LAG_HOURS), F.lit(MAX_LAG_HOURS))).alias("lag_hours")
    pairs = (people.select("*", lags).withColumn("hour", F.col("at") + F.col("lag_hours"))
             .join(attacks, ["site_id", "hour"], "left"))
    inside = F.col("at").between(first, last) & F.col("hour").between(first, last)
    x = F.when(inside, F.col("people").cast("double"))
    y = F.when(inside, F.coalesce("attacks", F.lit(0)).cast("double"))
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count_if(inside) >= 3)
    # ``corr`` itself divides by zero when a side is constant, also where its result is not used.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pairs.groupBy("site_id", "lag_hours").agg(
        F.count_if(inside).alias("hours"), F.when(varied, F.round(correlation, 6)).alias("correlation"))
