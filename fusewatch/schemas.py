"""Schemas of the records the jobs read and write.

File and message schemas keep the original field spelling (``URL_SCORE``,
``FUSED_SCORE``); Spark resolves columns case-insensitively, so the unrounded
fused score is called ``fused_raw`` inside DataFrames.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType)

# JSON payload of a threat message.
THREAT_PAYLOAD = StructType([
    StructField("timestamp", StringType()),
    StructField("indicator", StringType()),
    StructField("type", StringType()),
    StructField("confidence", DoubleType()),
    StructField("site_id", LongType()),
])

# Records as a topic delivers them (Kafka's columns).
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("timestampType", IntegerType()),
])

CAMERA_READING = StructType([
    StructField("reading_id", LongType()),
    StructField("site_id", LongType()),
    StructField("camera_id", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    StructField("person_count", IntegerType()),
])

# One line of a fusion result file.
FUSED_LINE = StructType([
    StructField("timestamp", StringType()),
    StructField("indicator", StringType()),
    StructField("type", StringType()),
    StructField("confidence", DoubleType()),
    StructField("URL_SCORE", DoubleType()),
    StructField("VIDEO_SCORE", DoubleType()),
    StructField("FUSED_SCORE", DoubleType()),
])

# Fused events as the fusion stage writes them to its JSON folder.
FUSED_FILE_RECORD = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("site_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("timestamp", StringType()),
    StructField("indicator", StringType()),
    StructField("type", StringType()),
    StructField("confidence", DoubleType()),
    StructField("URL_SCORE", FloatType()),
    StructField("VIDEO_SCORE", FloatType()),
    StructField("FUSED_SCORE", DoubleType()),
])

# One incident-log line.
INCIDENT_LINE = StructType([
    StructField("timestamp", StringType()),
    StructField("fused_score", DoubleType()),
    StructField("rl_action", StringType()),
    StructField("llm_summary", StringType()),
    StructField("assets", ArrayType(StringType())),
])

INCIDENT_LOG = StructType([
    StructField("seq", LongType()),
    StructField("site_id", LongType()),
    StructField("written_at", TimestampNTZType()),
    StructField("line", StringType()),
])

FILE_TABLE = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampNTZType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

FEED_DOWNLOAD = StructType([
    StructField("snapshot_id", LongType()),
    StructField("feed_name", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

INCIDENT_ASSETS = ["Network-Gateway", "CCTV-Main"]
