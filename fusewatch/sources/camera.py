"""Camera readings and stored camera frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_PATH = (r"site=(\d+)/cam=(\d{2})/(\d{8}T\d{6})(\d{6})Z_(\d+)\.pgm$")


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings that carry a person count (failed detections are NULL)."""
    return readings.where(F.col("person_count").isNotNull())


def frame_scan(frames: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Frames with site, camera, capture time and frame id from the path; empty files skipped.

    ``keep`` names further columns of ``frames`` to pass through.
    """
    path = F.col("path")
    stamp = F.concat(F.regexp_extract(path, FRAME_PATH, 3), F.lit("."),
                     F.regexp_extract(path, FRAME_PATH, 4))
    return frames.where(F.col("length") > 0).select(
        "path",
        F.regexp_extract(path, FRAME_PATH, 1).try_cast("bigint").alias("site_id"),
        F.regexp_extract(path, FRAME_PATH, 2).try_cast("int").alias("camera"),
        F.to_timestamp_ntz(stamp, F.lit("yyyyMMdd'T'HHmmss.SSSSSS")).alias("captured_at"),
        F.regexp_extract(path, FRAME_PATH, 5).try_cast("bigint").alias("frame_id"),
        "length", "content", *keep)
