"""Counting people in stored camera frames.

``count_people`` runs a caller-supplied detector over frames with
``mapInPandas``: each task builds the detector once from its factory and
counts every frame of its Arrow batches.  The built-in detector reads binary
PGM frames, where people appear as bright blobs, and counts 4-connected
regions of a brightness threshold or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fusewatch.functions.scoring import physical_risk
from fusewatch.session import ship_package

Detector = Callable[[bytes], "int | None"]
FRAME_COLUMNS = ("path", "site_id", "camera", "captured_at", "frame_id")


def read_pgm(data: bytes) -> np.ndarray | None:
    """Pixels of a binary (P5) 8-bit PGM image; None if malformed or truncated."""
    if not data or not data.startswith(b"P5"):
        return None
    fields: list[bytes] = []
    pos = 2
    while len(fields) < 3:
        while pos < len(data) and data[pos:pos + 1].isspace():
            pos += 1
        if pos < len(data) and data[pos:pos + 1] == b"#":
            while pos < len(data) and data[pos:pos + 1] not in (b"\n", b"\r"):
                pos += 1
            continue
        start = pos
        while pos < len(data) and not data[pos:pos + 1].isspace():
            pos += 1
        if start == pos:
            return None
        fields.append(data[start:pos])
    try:
        width, height, maxval = (int(f) for f in fields)
    except ValueError:
        return None
    pos += 1
    if maxval > 255 or len(data) - pos < width * height:
        return None
    return np.frombuffer(data, dtype=np.uint8, count=width * height, offset=pos).reshape(height, width)


def count_blobs(pixels: np.ndarray, threshold: int = 128) -> int:
    """Number of regions of pixels of at least ``threshold``, joined along edges.

    One pass over the rows: every run of bright pixels starts as a region of its own and is merged
    with the runs that it touches in the row above.
    """
    bright = np.zeros((pixels.shape[0], pixels.shape[1] + 2), np.int8)
    bright[:, 1:-1] = pixels >= threshold
    rows, starts = np.nonzero(np.diff(bright, axis=1) == 1)
    ends = np.nonzero(np.diff(bright, axis=1) == -1)[1]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    regions, above = len(rows), 0
    for i, (row, start, end) in enumerate(zip(rows.tolist(), starts.tolist(), ends.tolist())):
        while rows[above] < row - 1 or rows[above] == row - 1 and ends[above] <= start:
            above += 1
        k = above
        while rows[k] == row - 1 and starts[k] < end:
            a, b = root(i), root(k)
            if a != b:
                parent[a] = b
                regions -= 1
            k += 1
    return regions


def bright_blob_detector(threshold: int = 128) -> Detector:
    """Detector factory result: counts bright blobs in a PGM frame (None if unreadable)."""
    def detect(data: bytes) -> int | None:
        pixels = read_pgm(data)
        return None if pixels is None else count_blobs(pixels, threshold)
    return detect


def count_people(frames: DataFrame, detector_factory: Callable[[], Detector] = bright_blob_detector,
                 keep: tuple[str, ...] = FRAME_COLUMNS) -> DataFrame:
    """Camera readings of scanned frames: person_count and physical_score per frame.

    Unreadable frames get a NULL count, which the fusion stage ignores.
    """
    cols = list(keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = detector_factory()
        for pdf in batches:
            counts = [detect(bytes(c)) if c is not None else None for c in pdf["content"]]
            out = pdf[cols].copy()
            out["person_count"] = pd.array(counts, dtype="Int32")
            yield out

    ship_package(frames.sparkSession)
    schema = StructType([*frames.select(*cols).schema.fields, StructField("person_count", IntegerType())])
    counted = frames.select(*cols, "content").mapInPandas(run, schema)
    return counted.withColumn("physical_score", F.when(
        F.col("person_count").isNotNull(), physical_risk(F.col("person_count"))))


def as_readings(counted: DataFrame) -> DataFrame:
    """Counted frames in the camera-reading layout, ready for the fusion stage.

    A frame arrives when its file is written (``modificationTime``, if the frames kept it).
    """
    arrived = "modificationTime" if "modificationTime" in counted.columns else "captured_at"
    return counted.select(
        F.col("frame_id").alias("reading_id"), "site_id",
        F.format_string("cam-%02d", F.col("camera")).alias("camera_id"),
        F.col("captured_at").alias("ts"), F.col(arrived).alias("received_at"),
        "person_count")
