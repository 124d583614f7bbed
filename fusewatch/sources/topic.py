"""Threat messages on the topic: publishing, subscribing and decoding.

A record is identified by (topic, partition, offset).  Overlapping dumps can
hold exact copies of a record; redeliveries at new offsets are new records.
The payload is strict UTF-8 JSON; anything else decodes to NULL fields and is
rejected before scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.functions.jsontext import evaluate_once, is_json_object, parse_json_object
from fusewatch.schemas import THREAT_PAYLOAD

RECORD_ID = ["topic", "partition", "offset"]


def value_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text, invalid bytes replaced; NULL stays NULL."""
    return F.call_function("make_valid_utf8", value.cast("string"))


def decode_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat event columns of every record (copies are kept; see ``distinct_records``).

    Output: topic, partition, offset, ts (the record time, used as event time),
    the payload fields timestamp, indicator, type, confidence, site_id, the
    payload text as ``raw_value`` and ``parsed`` (true if it was a JSON object).
    ``keep`` names further record columns to pass through.
    """
    text = value_text(F.col("value"))
    decoded = (raw
               .select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                       text.alias("raw_value"), *keep)
               .select("*", is_json_object(F.col("raw_value")).alias("parsed"))
               .select("*", parse_json_object(F.col("raw_value"), THREAT_PAYLOAD, F.col("parsed")).alias("p"))
               .select("topic", "partition", "offset", "ts", "p.*", "raw_value", "parsed", *keep))
    return evaluate_once(decoded, [f.name for f in THREAT_PAYLOAD.fields] + ["parsed"])


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); exact copies collapse into one."""
    return raw.dropDuplicates(RECORD_ID)


def is_valid_event(decoded: DataFrame) -> Column:
    """A record can be scored if it names a site and carries a usable confidence."""
    conf = F.col("confidence")
    return F.col("site_id").isNotNull() & conf.isNotNull() & ~F.isnan(conf)


def reject_reason() -> Column:
    """Why a record cannot be scored (NULL if it can)."""
    conf = F.col("confidence")
    return (F.when(~F.col("parsed"), F.lit("unparsable"))
            .when(F.col("site_id").isNull(), F.lit("no_site"))
            .when(conf.isNull() | F.isnan(conf), F.lit("no_confidence")))


def encode_events(events: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``value``: the JSON text of ``fields`` as UTF-8 bytes, with no key."""
    return events.withColumn("value", F.encode(F.to_json(F.struct(*fields)), "UTF-8"))


def write_topic(df: DataFrame, topic: str, fmt: str = "kafka",
                options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Publish the ``value`` column (and ``key`` if present) to a topic in batch."""
    cols = [c for c in ("key", "value") if c in df.columns]
    writer = df.select(*cols).write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.option("topic", topic).save()
    else:
        writer.mode("append").save(path)


def read_topic(spark: SparkSession, topic: str, fmt: str = "kafka",
               options: dict[str, str] | None = None, path: str | None = None,
               starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a topic as a stream.  Non-Kafka formats read a folder of records."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return (reader.option("subscribe", topic)
                .option("startingOffsets", starting_offsets).load())
    from fusewatch.schemas import TOPIC_RECORD
    return reader.schema(TOPIC_RECORD).load(path)
