"""Result files of the fusion stage, read the way the decision stage reads them.

Files are listed as rows (path, modificationTime, length, content), as a
``binaryFile`` scan returns them.  A file's content is UTF-8 JSON lines split at
LF; a final LF ends the last line and an empty file has no lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.functions.jsontext import evaluate_once, is_json_object, parse_json_object
from fusewatch.schemas import FUSED_LINE

FUSED_FIELDS = [f.name for f in FUSED_LINE.fields]


def site_from_path(path: Column) -> Column:
    """The site id written in a ``site=<id>`` path segment."""
    return F.regexp_extract(path, r"site=(\d+)", 1).try_cast("bigint")


def content_lines(content: Column) -> Column:
    """Array of the LF-separated lines of UTF-8 content."""
    text = F.call_function("make_valid_utf8", content.cast("string"))
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1))


def line_score(line: Column, fused_score: Column, is_object: Column | None = None) -> Column:
    """Score of a line: FUSED_SCORE if a number, 0.0 if the object lacks the key, else NULL."""
    has_key = F.coalesce(F.array_contains(F.json_object_keys(line), "FUSED_SCORE"), F.lit(False))
    flag = is_json_object(line) if is_object is None else is_object
    return (F.when(~flag, F.lit(None).cast("double"))
            .when(~has_key, F.lit(0.0))
            .otherwise(fused_score))


def scan_lines(files: DataFrame) -> DataFrame:
    """One row per line: path, site_id, modificationTime, line_no, the seven fields, score."""
    exploded = files.select(
        "path", site_from_path(F.col("path")).alias("site_id"), "modificationTime",
        F.posexplode(content_lines(F.col("content"))).alias("line_no", "line"))
    flagged = exploded.select("*", is_json_object(F.col("line")).alias("_obj"))
    parsed = flagged.select("*", parse_json_object(F.col("line"), FUSED_LINE, F.col("_obj")).alias("f"))
    return evaluate_once(parsed.select(
        "path", "site_id", "modificationTime", F.col("line_no").cast("int").alias("line_no"),
        *[F.col("f." + c).alias(c) for c in FUSED_FIELDS],
        line_score(F.col("line"), F.col("f.FUSED_SCORE"), F.col("_obj")).alias("score")),
        [*FUSED_FIELDS, "score"])


def first_line_scores(files: DataFrame) -> DataFrame:
    """Each non-empty file with the score of its first line (NULL if skipped)."""
    text = F.call_function("make_valid_utf8", F.col("content").cast("string"))
    first = F.substring_index(text, "\n", 1)
    lines = (files.where(F.col("length") > 0)
             .select("path", site_from_path(F.col("path")).alias("site_id"), "modificationTime",
                     first.alias("_first"))
             .withColumn("_obj", is_json_object(F.col("_first"))))
    f = parse_json_object(F.col("_first"), FUSED_LINE, F.col("_obj"))
    return lines.select("path", "site_id", "modificationTime",
                        line_score(F.col("_first"), f["FUSED_SCORE"], F.col("_obj")).alias("score"))


def list_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """List a result folder as file rows (the binaryFile scan skips empty files)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder))
