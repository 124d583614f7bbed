"""Analytics over the incident log: counts, summaries, running metrics, signals.

A site's *series* is its parsed incidents with a score, in ``seq`` order; the
log's repeated lines are separate rows.  Per-row metrics describe the series
as it stood when each incident was logged; snapshots take each site's latest
row.  The estate view treats all sites as one series ordered by
(written_at, seq).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fusewatch.functions.numeric import round_scaled
from fusewatch.functions.scoring import audit_severity, is_lockdown
from fusewatch.functions.text import markdown_cell
from fusewatch.functions.timefmt import report_time_text
from fusewatch.operators.ordered import chunk_seconds_for, id_chunk, peak_rate, running_total, time_chunk
from fusewatch.operators.series import WARM_UP, latest_metrics, recent_metrics, running_metrics
from fusewatch.operators.signals import derived_columns, signal_rows, with_signals
from fusewatch.sources.incident_log import incidents

# At most this many consecutive log ids share a chunk of one site's series.
LOG_CHUNK_IDS = 1 << 18
# The estate series is chunked by write time instead; ``None`` derives the width
# from the log's write rate.
ESTATE_CHUNK_SECONDS = None

KPI_COLUMNS = ["site_id", "seq", "fused_score", "rl_action", "forecast", "entropy", "z",
               "stat_state", "status"]
SIGNAL_COLUMNS = ["var", "drift", "peak", "decay", "bias", "freq", "rms", "jit", "gain",
                  "load", "snr", "vect"]


def series(log: DataFrame) -> DataFrame:
    """Parsed incidents with a score: the rows every series metric is built on."""
    return incidents(log).where(F.col("fused_score").isNotNull())


def scores(log: DataFrame) -> DataFrame:
    """The series without its texts: all that the metrics and their views need."""
    return series(log).select("site_id", "seq", "written_at", "fused_score", "rl_action")


def site_positions(log: DataFrame, chunk_ids: int = LOG_CHUNK_IDS) -> DataFrame:
    """Every series row with its place ``n`` in its site's series."""
    return running_total(scores(log), ["site_id"], ["seq"], id_chunk(F.col("seq"), chunk_ids), F.lit(1), "n")


def site_latest(log: DataFrame) -> DataFrame:
    """Metrics of every site's latest series row."""
    return latest_metrics(scores(log), ["site_id"], ["seq"])


def estate_latest(log: DataFrame) -> DataFrame:
    """Metrics of the latest row of the whole estate, in (written_at, seq) order."""
    return latest_metrics(scores(log), [], ["written_at", "seq"])


def site_metrics(log: DataFrame, chunk_ids: int = LOG_CHUNK_IDS) -> DataFrame:
    """Running metrics of every site's series, one row per series row."""
    return running_metrics(scores(log), ["site_id"], ["seq"], id_chunk(F.col("seq"), chunk_ids))


def site_recent(log: DataFrame, chunk_ids: int = LOG_CHUNK_IDS) -> DataFrame:
    """The metrics of every series row that depend on its site's last five scores only."""
    return recent_metrics(scores(log), ["site_id"], ["seq"], id_chunk(F.col("seq"), chunk_ids))


def estate_metrics(log: DataFrame, chunk_seconds: int | None = ESTATE_CHUNK_SECONDS) -> DataFrame:
    """Running metrics of the whole estate as one series ordered by (written_at, seq)."""
    if chunk_seconds is None:
        rate = peak_rate(log.select("written_at"), [], "written_at").first()["rate"] or 0.0
        chunk_seconds = chunk_seconds_for([rate])
    return running_metrics(scores(log), [], ["written_at", "seq"],
                           time_chunk(F.col("written_at"), chunk_seconds))


# Row-level views of the running metrics.

def score_series(metrics: DataFrame) -> DataFrame:
    return metrics.select("site_id", (F.col("n") - 1).alias("position"), "seq", "written_at",
                          "fused_score")


def score_zscore(metrics: DataFrame) -> DataFrame:
    return metrics.select("site_id", "seq", "n", "fused_score", "z", "stat_state")


def risk_status(metrics: DataFrame) -> DataFrame:
    return metrics.select("site_id", "seq", "n", "fused_score", "recent_mean", "status")


def score_forecast(metrics: DataFrame) -> DataFrame:
    return metrics.select("site_id", "seq", "n", "fused_score", "forecast")


def signal_var(metrics: DataFrame) -> DataFrame:
    return metrics.select("site_id", "seq", "n", "var")


def signal_jitter(metrics: DataFrame) -> DataFrame:
    return metrics.select("site_id", "seq", "n", "jit")


def running_view(metrics: DataFrame) -> DataFrame:
    return metrics.select("site_id", "seq", "n", "fused_score", "entropy", "z", "stat_state",
                          "status", "forecast")


def anomaly_incidents(metrics: DataFrame) -> DataFrame:
    return (metrics.where(F.col("stat_state") == "ANOMALY")
            .select("site_id", "seq", "n", "fused_score", "z", "rl_action"))


def signal_history(metrics: DataFrame) -> DataFrame:
    return signal_rows(with_signals(metrics), ["site_id", "seq"])


# Latest-row snapshots.

def latest(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("is_latest"))


def kpi_snapshot(metrics: DataFrame) -> DataFrame:
    return latest(metrics).select(*KPI_COLUMNS)


def dashboard_snapshot(metrics: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Headline figures and signals of every site's latest row, with the columns ``keep``."""
    snap = with_signals(latest(metrics))
    return snap.select(*KPI_COLUMNS, *keep, *[F.col(c).cast("bigint" if c == "load" else "double").alias(c)
                                       for c in SIGNAL_COLUMNS])


def estate_kpi_snapshot(metrics: DataFrame) -> DataFrame:
    return latest(metrics).select(*KPI_COLUMNS[1:])


def critical_sites(metrics: DataFrame) -> DataFrame:
    return (latest(metrics).where(F.col("status") == "CRITICAL")
            .select("site_id", "seq", "fused_score", "recent_mean"))


def derived_signals(metrics: DataFrame) -> DataFrame:
    snap = latest(metrics)
    cols = derived_columns(F.col("fused_score"), F.col("z"), F.col("entropy"), F.col("forecast"))
    return snap.select("site_id", *[cols[c].alias(c) for c in
                                    ["drift", "decay", "bias", "gain", "vect", "freq", "snr"]])


def signal_array(metrics: DataFrame) -> DataFrame:
    return signal_rows(with_signals(latest(metrics)), ["site_id"])


def estate_signal_array(metrics: DataFrame) -> DataFrame:
    """The twelve signals of the estate's latest row, from ``estate_metrics``."""
    return signal_rows(with_signals(latest(metrics)), [])


# Whole-series aggregates: grouped, partially aggregated before the shuffle.

def incident_count(log: DataFrame) -> DataFrame:
    return incidents(log).groupBy("site_id").agg(F.count("*").alias("incidents"))


def latest_incident(log: DataFrame) -> DataFrame:
    fields = ["seq", "written_at", "timestamp", "fused_score", "rl_action", "llm_summary", "assets"]
    last = incidents(log).groupBy("site_id").agg(
        F.max_by(F.struct(*fields), F.col("seq")).alias("r"))
    return last.select("site_id", *[F.col("r." + c).alias(c) for c in fields])


def executive_summary(log: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Per site: report time, total parsed incidents, latest action and narrative."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    agg = incidents(log).groupBy("site_id").agg(
        F.count("*").alias("total_incidents"),
        F.max_by(F.struct("rl_action", "llm_summary"), F.col("seq")).alias("r"))
    return agg.select("site_id", report_time_text(as_of_col).alias("report_time"),
                      "total_incidents", F.col("r.rl_action").alias("latest_action"),
                      F.col("r.llm_summary").alias("latest_summary"))


def summary_rows(summary: DataFrame) -> DataFrame:
    """Executive summaries with the narrative made safe for a Markdown table cell."""
    return summary.select("site_id", "report_time", "total_incidents", "latest_action",
                          markdown_cell(F.col("latest_summary")).alias("analysis_cell"))


def score_distribution(log: DataFrame) -> DataFrame:
    counts = series(log).groupBy("site_id", "fused_score").agg(F.count("*").alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("site_id"))
    return counts.withColumn("share", F.col("incidents") / total)


def score_entropy(log: DataFrame) -> DataFrame:
    """Entropy in nats of each site's score distribution, rounded to 3 places."""
    dist = score_distribution(log)
    per_site = dist.groupBy("site_id").agg(
        F.sum("incidents").alias("rows"),
        (-F.sum(F.col("share") * F.log(F.col("share")))).alias("h"))
    return per_site.select("site_id", "rows", F.when(F.col("rows") < WARM_UP, F.lit(0.0))
                           .otherwise(round_scaled(F.col("h"), 3)).alias("entropy"))


def signal_peak(log: DataFrame) -> DataFrame:
    return series(log).groupBy("site_id").agg(F.max("fused_score").alias("peak"))


def signal_rms(log: DataFrame) -> DataFrame:
    x = F.col("fused_score")
    return series(log).groupBy("site_id").agg(
        (F.sqrt(F.avg(x * x)) / F.lit(10.0)).alias("rms"))


def signal_load(log: DataFrame) -> DataFrame:
    return series(log).groupBy("site_id").agg((F.count("*") % 100).alias("load"))


def incident_severity(log: DataFrame) -> DataFrame:
    return incidents(log).select(
        "seq", "site_id", "fused_score", "rl_action",
        is_lockdown(F.col("rl_action")).alias("lockdown"),
        audit_severity(F.col("fused_score"), F.col("rl_action")).alias("severity"))


def audit_log(log: DataFrame, limit: int = 10) -> DataFrame:
    """Each site's ``limit`` newest incidents, newest first, with their severity.

    ``row_number() <= limit`` lets Spark keep only the top rows of each site in
    every task before the shuffle, so a busy site sends ``limit`` rows per task.
    """
    w = Window.partitionBy("site_id").orderBy(F.col("seq").desc())
    ranked = incidents(log).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("site_id", F.col("rank").cast("int"), "seq", "timestamp", "fused_score",
                         "rl_action", "llm_summary",
                         audit_severity(F.col("fused_score"), F.col("rl_action")).alias("severity"))


def dashboard_refresh(log: DataFrame, chunk_ids: int = LOG_CHUNK_IDS) -> dict[str, DataFrame]:
    """One dashboard refresh: snapshot, audit log and score series from one state of the log.

    A table's files are listed when ``log`` is opened, so lines appended while the refresh runs
    appear in none of its parts rather than in some of them.
    """
    return {"snapshot": dashboard_snapshot(site_latest(log)), "audit_log": audit_log(log),
            "score_series": score_series(site_positions(log, chunk_ids))}
