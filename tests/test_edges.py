"""Edge cases of files, topics, restarts and plans, on small inputs built here."""

import datetime as dt
import os
import subprocess
import sys
import time
import uuid

from pyspark.sql import Row
from pyspark.sql import functions as F

from fusewatch.plans import files as file_plans
from fusewatch.plans import incidents as inc
from fusewatch.schemas import FUSED_FILE_RECORD
from fusewatch.sources import sinks, topic
from fusewatch.sources.fusion_files import list_files, scan_lines
from fusewatch.sources.tables import read_table
from fusewatch.streaming import jobs
from tests.oracle import data_dir

TS = dt.datetime(2026, 3, 2, 1, 0, 0)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_first_line_rules_and_newest_file(spark, scratch):
    # Result files and torn or mistyped lines made up for the test.
    root = os.path.join(scratch, "fusion-" + uuid.uuid4().hex)
    site = os.path.join(root, "site=7")
    _write(os.path.join(site, "part-00000-a-c000.json"), '{"FUSED_SCORE": 90.0}\n')
    time.sleep(1.1)
    _write(os.path.join(site, "part-00001-b-c000.json"), '{"FUSED_SCORE": 10.0}\n{"FUSED_SCORE": 80.0}')
    time.sleep(1.1)
    _write(os.path.join(site, "part-00002-c-c000.json"), "")
    files = list_files(spark, root).withColumn("modificationTime", F.col("modificationTime").cast("timestamp_ntz"))
    poll = file_plans.latest_score_poll(files).collect()
    assert [(r.site_id, r.score) for r in poll] == [(7, 10.0)]
    lines = spark.createDataFrame(
        [Row(path="file:/x/site=1/p.json", modificationTime=TS, length=1,
             content=bytearray(b'{}\n{"FUSED_SCORE": null}\nx\n{"fused_score": 5}\n{"FUSED_SCORE": "7"}\n'))])
    scores = [r.score for r in scan_lines(lines).orderBy("line_no").collect()]
    assert scores == [0.0, None, None, 0.0, None]


def test_topic_round_trip_over_record_folder(spark, scratch):
    # A threat message made up for the test.
    folder = os.path.join(scratch, "topic-" + uuid.uuid4().hex)
    events = spark.createDataFrame([("2026-03-02 00:00:00", "https://a.test/x", "phishing", 0.85)],
                                   "timestamp string, indicator string, type string, confidence double")
    encoded = topic.encode_events(events, ["timestamp", "indicator", "type", "confidence"])
    records = encoded.select(F.lit(None).cast("binary").alias("key"), "value",
                             F.lit("threat-intel-raw").alias("topic"), F.lit(0).alias("partition"),
                             F.lit(1).cast("long").alias("offset"), F.lit(TS).alias("timestamp"),
                             F.lit(0).alias("timestampType"))
    records.write.parquet(folder)
    stream = topic.read_topic(spark, "threat-intel-raw", fmt="parquet", path=folder)
    out = os.path.join(scratch, "topic-out-" + uuid.uuid4().hex)
    query = jobs.start_ingest(stream, out, {"availableNow": True})
    query.awaitTermination()
    row = jobs.ingested(spark, out).first()
    assert (row.indicator, row.type, row.confidence, row.risk_level, row.site_id) == (
        "https://a.test/x", "phishing", 0.85, 85.0, None)


def test_ingest_shows_each_batch_on_the_console(scratch):
    """Spark prints to the output of its own process, so the stream runs in one of its own."""
    folder = os.path.join(scratch, "console-" + uuid.uuid4().hex)
    script = f"""
from fusewatch.session import build_session
from fusewatch.sources.tables import stream_table
from fusewatch.streaming import jobs
spark = build_session("local[2]", checkpoint_dir={folder!r})
once = {{"availableNow": True}}
jobs.start_ingest(stream_table(spark, {data_dir("sf0.001")!r}, "threat_messages"), {folder!r}, once).awaitTermination()
jobs.start_ingest_console(spark, {folder!r}, once, rows=3).awaitTermination()
"""
    shown = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300).stdout
    lines = shown[shown.index("Batch: 0"):].splitlines()
    header = next(x for x in lines if x.startswith("|partition"))
    assert [c.strip() for c in header.strip("|").split("|")] == jobs.INGEST_SCHEMA.fieldNames()
    assert sum(x.startswith("|") for x in lines) == 4 and "only showing top 3 rows" in shown


def test_console_takes_only_the_rows_it_shows(spark, scratch, capfd):
    folder = os.path.join(scratch, "long-batch-" + uuid.uuid4().hex)
    text = F.concat_ws("", *[F.sha2(F.concat("id", F.lit(str(i))), 512) for i in range(4)])
    spark.range(0, 20_000, 1, 4).select(text.alias("text")).write.parquet(f"{folder}/rows")
    stream = spark.readStream.schema("text string").parquet(f"{folder}/rows")
    limits = spark.sparkContext._conf
    before = limits.get("spark.driver.maxResultSize", "1g")
    limits.set("spark.driver.maxResultSize", "1m")
    try:
        sinks.start_console(stream, f"{folder}/checkpoint", rows=3).awaitTermination()
    finally:
        limits.set("spark.driver.maxResultSize", before)
    shown = capfd.readouterr().out
    assert "Batch: 0" in shown and "only showing top 3 rows" in shown


def test_score_spanning_a_restart_gives_one_incident(spark, scratch):
    src = os.path.join(scratch, "fused-" + uuid.uuid4().hex)
    folder = os.path.join(scratch, "decide-" + uuid.uuid4().hex)

    def land(offset, score, minute):
        row = Row(partition=0, offset=offset, site_id=3, ts=TS + dt.timedelta(minutes=minute),
                  timestamp=None, indicator="u", type="phishing", confidence=0.5, URL_SCORE=25.0,
                  VIDEO_SCORE=0.0, FUSED_SCORE=score)
        spark.createDataFrame([row], FUSED_FILE_RECORD).write.mode("append").options(
            **sinks.JSON_OPTIONS).json(src)

    def run():
        stream = (spark.readStream.schema(FUSED_FILE_RECORD).options(**sinks.JSON_OPTIONS).json(src))
        jobs.start_decisions(stream, folder, {"availableNow": True}).awaitTermination()

    land(1, 37.5, 0)
    land(2, 45.5, 1)
    run()
    land(3, 45.5, 2)
    land(4, 37.5, 3)
    run()
    got = [(r.offset, r.fused_score) for r in jobs.decided(spark, folder).orderBy("offset").collect()]
    assert got == [(1, 37.5), (2, 45.5), (4, 37.5)]


def test_keyed_flagship_plan_has_no_python_and_no_single_partition(spark):
    d = data_dir("sf0.001")
    plan = inc.incidents(read_table(spark, d, "threat_messages"), read_table(spark, d, "camera_readings"),
                         chunk_seconds=3600)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_strict_json_fields_and_small_scores(spark):
    from fusewatch.functions.jsontext import is_json_object, parse_json_object
    from fusewatch.functions.text import shortest_decimal
    from pyspark.sql.types import StructType
    texts = ['{"a": "x", "n": 1}', '{"a": 5, "n": "1"}', '{"a": "x"} more', '{"a": "x"}, {"a": "y"}', '{"a": "x", "a": "y"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select(is_json_object(F.col("t")).alias("ok"),
                    parse_json_object(F.col("t"), StructType.fromDDL("a string, n double")).alias("p"), "i").orderBy("i").collect()
    assert [(r.ok, r.p.a, r.p.n) for r in got] == [
        (True, "x", 1.0), (True, None, None), (False, None, None), (False, None, None), (True, "y", None)]
    scores = [0.0003000000142492354, 1e-05, 2.5e-07, 45.5, 70.0, 0.0, 12345678.5]
    rows = spark.createDataFrame([(x,) for x in scores], "x double").select("x", shortest_decimal(F.col("x"))).collect()
    assert all(float(t) == x and "E" not in t for x, t in rows)


def test_missing_log_is_empty(spark, scratch):
    from fusewatch.plans import queries
    assert queries.incident_log_scan(spark, scratch + "/nowhere").count() == 0
