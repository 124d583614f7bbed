"""Decisions from the fusion stage's result files.

The decision stage reads result files rather than the topic: every scored
line becomes an event of its site, ordered by (modificationTime, path,
line_no), and the site's change gate turns those events into incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusewatch.functions.numeric import round_exact
from fusewatch.functions.scoring import response_action
from fusewatch.functions.timefmt import ctime_text
from fusewatch.schemas import INCIDENT_ASSETS
from fusewatch.operators.ordered import chunk_seconds_for, change_gate, peak_rate, time_chunk
from fusewatch.sources.fusion_files import content_lines, first_line_scores, scan_lines, site_from_path

# ``None`` derives the chunk width from the densest site's lines per second.
FILE_CHUNK_SECONDS = None
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DECISION_COLUMNS = ["site_id", "path", "line_no", "score", "fused_score", "rl_action", "event_time"]


def fused_file_scan(files: DataFrame) -> DataFrame:
    return scan_lines(files)


def latest_score_poll(files: DataFrame) -> DataFrame:
    """Per site, the score on the first line of its newest non-empty file (if scored).

    Files are chosen by path and time alone; only the chosen ones are parsed.
    """
    newest = (files.where(F.col("length") > 0).groupBy(site_from_path(F.col("path")).alias("site_id"))
              .agg(F.max_by("path", F.struct("modificationTime", "path")).alias("path")))
    chosen = files.join(newest.select("path"), "path", "left_semi")
    return (first_line_scores(chosen).select("site_id", "path", "modificationTime", "score")
            .where(F.col("score").isNotNull()))


def derive_chunk_seconds(files: DataFrame) -> int:
    """Chunk width for result files: the densest site's lines per second, from line counts only."""
    counted = files.select(site_from_path(F.col("path")).alias("site_id"), "modificationTime",
                           F.size(content_lines(F.col("content"))).alias("n"))
    return chunk_seconds_for([peak_rate(counted, ["site_id"], "modificationTime", "n").first()["rate"] or 0.0])


def decisions(lines: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Incidents of scored lines: one per change of a site's score."""
    events = lines.where(F.col("score").isNotNull())
    kept = change_gate(events, ["site_id"], ["modificationTime", "path", "line_no"], "score",
                       chunk=time_chunk(F.col("modificationTime"), chunk_seconds))
    return decision_fields(kept)


def decision_fields(kept: DataFrame) -> DataFrame:
    """Incident columns of the lines that changed a site's score."""
    return kept.select(
        "site_id", "path", "line_no", "score",
        round_exact(F.col("score"), 2).alias("fused_score"),
        response_action(F.col("score")).alias("rl_action"),
        F.try_to_timestamp(F.col("timestamp"), F.lit(EVENT_TIME_FORMAT))
        .cast("timestamp_ntz").alias("event_time"))


def fused_folder_decisions(files: DataFrame, chunk_seconds: int | None = FILE_CHUNK_SECONDS) -> DataFrame:
    """Incidents of a folder of result files, per site in (modificationTime, path, line_no) order."""
    if chunk_seconds is None:
        chunk_seconds = derive_chunk_seconds(files)
    return decisions(scan_lines(files), chunk_seconds)


def as_log_lines(decided: DataFrame) -> DataFrame:
    """Incident-log JSON lines of decisions (no narrative; fixed assets)."""
    record = F.struct(ctime_text(F.col("event_time")).alias("timestamp"), "fused_score", "rl_action",
                      F.lit(None).cast("string").alias("llm_summary"),
                      F.array(*[F.lit(a) for a in INCIDENT_ASSETS]).alias("assets"))
    return decided.select("site_id", "path", "line_no",
                          F.to_json(record, {"ignoreNullFields": "false"}).alias("line"))

