"""The incident log: one JSON line per incident, appended by the decision stage.

A line is a parsed incident if it is a JSON object; its fields match by exact
name and a field of the wrong JSON type (a score given as text) reads as NULL.
Lines that are not objects are rejects, reported instead of failing readers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.functions.jsontext import evaluate_once, is_json_object, parse_json_object
from fusewatch.schemas import INCIDENT_LINE, INCIDENT_LOG

INCIDENT_FIELDS = [f.name for f in INCIDENT_LINE.fields]


def parse_log(log: DataFrame) -> DataFrame:
    """Every log line with ``parsed`` and the five incident fields (NULL for rejects)."""
    return evaluate_once(
        log.select("*", is_json_object(F.col("line")).alias("parsed"))
        .select("*", parse_json_object(F.col("line"), INCIDENT_LINE, F.col("parsed")).alias("i"))
        .select(*log.columns, "parsed", "i.*"), ["parsed", *INCIDENT_FIELDS])


def incidents(log: DataFrame) -> DataFrame:
    """Parsed incidents: seq, site_id, written_at and the five fields."""
    return (parse_log(log).where(F.col("parsed"))
            .select("seq", "site_id", "written_at", *INCIDENT_FIELDS))


def rejects(log: DataFrame) -> DataFrame:
    """Log lines that are not JSON objects, with their text unchanged."""
    return parse_log(log).where(~F.col("parsed")).select("seq", "site_id", "written_at", "line")


def empty_incidents(spark: SparkSession) -> DataFrame:
    schema = INCIDENT_LOG.fields[:3] + INCIDENT_LINE.fields
    from pyspark.sql.types import StructType
    return spark.createDataFrame([], StructType(schema))


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Load the log at ``path`` as typed incidents; a missing log is an empty table."""
    try:
        log = spark.read.schema(INCIDENT_LOG).parquet(path)
        log.schema  # resolves the path
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(getattr(err, "getCondition", lambda: "")() or err):
            return empty_incidents(spark)
        raise
    return incidents(log)


def read_json_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON-lines incident files as log lines (one row per line)."""
    try:
        lines = spark.read.text(path)
        lines.schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "line string")
        raise
    return lines.withColumnRenamed("value", "line")
