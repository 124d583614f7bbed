"""Round trips of the writers and the model jobs, on small rows built here."""

import datetime as dt
import glob
import os

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from fusewatch.functions import markdown_cell
from fusewatch.inference.detection import bright_blob_detector, count_people
from fusewatch.inference.narrative import narrate
from fusewatch.plans import dashboard as dash
from fusewatch.sources import sinks
from fusewatch.sources.camera import frame_scan
from fusewatch.sources.incident_log import incidents

TS = dt.datetime(2026, 3, 2, 3, 4, 5)


def test_fused_json_keeps_nulls_and_case(spark, scratch):
    rows = [Row(site_id=1, partition=0, offset=5, ts=TS, indicator=None, type=None, confidence=0.5,
                url_score=25.0, physical_score=None, fused_raw=15.000000000000002)]
    df = spark.createDataFrame(rows, "site_id long, partition int, offset long, ts timestamp_ntz, "
                                     "indicator string, type string, confidence double, "
                                     "url_score float, physical_score float, fused_raw double")
    path = os.path.join(scratch, "fused-json")
    sinks.write_fused_json(df, path)
    text = "".join(open(part).read() for part in sorted(glob.glob(path + "/part-*.json")))
    assert '"FUSED_SCORE"' in text and '"VIDEO_SCORE":null' in text
    back = sinks.read_fused_json(spark, path).first()
    assert back.VIDEO_SCORE is None and back.type is None and back.ts == TS
    assert back.FUSED_SCORE == 15.000000000000002 and back.URL_SCORE == 25.0


# Made-up narratives exercising CSV and Markdown escaping.
NARRATIVES = ['comma, "quote" | pipe\nnew line', "  padded  ", "ünïcödé ✓", None, ""]


def _log(spark):
    lines = []
    for i, text in enumerate(NARRATIVES):
        summary = "null" if text is None else '"' + text.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n") + '"'
        lines.append(Row(seq=i, site_id=3, written_at=TS,
                         line='{"timestamp": "t", "fused_score": 12.5, "rl_action": "ALERT-ADMIN", '
                              '"llm_summary": %s, "assets": ["Network-Gateway", "CCTV-Main"]}' % summary))
    return spark.createDataFrame(lines)


def test_csv_round_trip(spark, scratch):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
    path = os.path.join(scratch, "csv")
    rows = sinks.csv_rows(incidents(_log(spark)))
    sinks.write_csv(rows, path)
    for part in glob.glob(path + "/part-*.csv"):
        assert open(part, encoding="utf-8").readline().startswith("site_id,seq,timestamp")
    schema = StructType([StructField("site_id", LongType()), StructField("seq", LongType()),
                         StructField("timestamp", StringType()), StructField("fused_score", DoubleType()),
                         StructField("rl_action", StringType()), StructField("llm_summary", StringType()),
                         StructField("assets_text", StringType())])
    back = {r.seq: r for r in sinks.read_csv(spark, path, schema).collect()}
    for i, text in enumerate(NARRATIVES):
        assert back[i].llm_summary == text or (text is None and back[i].llm_summary in (None, ""))
        assert back[i].assets_text == "['Network-Gateway', 'CCTV-Main']"


def test_report_cell_and_overwrite(spark, scratch):
    path = os.path.join(scratch, "reports")
    summary = dash.summary_rows(dash.executive_summary(_log(spark), dt.datetime(2026, 3, 3)))
    row = summary.first()
    assert row.report_time == "2026-03-03 00:00:00.000000" and row.total_incidents == 5
    sinks.write_reports(summary, path)
    sinks.write_reports(summary, path)
    files = glob.glob(path + "/site_id=3/part-*.txt")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert "| Total Incidents | 5 |" in text and "| AI Analysis | " in text
    cell = spark.createDataFrame([("a|b\\c\r\nd",)], "t string").select(
        markdown_cell(F.col("t"))).first()[0]
    assert cell == "a\\|b\\\\c<br>d"


def test_reports_are_written_by_several_tasks(spark, scratch):
    path = os.path.join(scratch, "many-reports")
    sites = spark.range(40).selectExpr("id as site_id", "'now' as report_time", "1L as total_incidents",
                                       "'ALLOW' as latest_action", "'quiet' as analysis_cell")
    sinks.write_reports(sites, path)
    files = glob.glob(path + "/site_id=*/part-*.txt")
    assert len(files) == 40 and len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_append_once(spark, scratch):
    log_dir = os.path.join(scratch, "log-once")
    inc = spark.createDataFrame(
        [Row(site_id=1, partition=0, offset=i, timestamp="Mon Mar  2 00:00:00 2026", fused_score=1.0 * i,
             rl_action="ALERT-ADMIN", assets=["Network-Gateway", "CCTV-Main"]) for i in range(4)])
    first = sinks.append_incidents_once(spark, inc, log_dir)
    assert first.count() == 4
    again = sinks.append_incidents_once(spark, inc, log_dir)
    assert again.count() == 0
    more = inc.union(inc.limit(1).withColumn("offset", F.lit(9).cast("long")))
    assert sinks.append_incidents_once(spark, more, log_dir).count() == 1
    lines = sinks.read_log_lines(spark, log_dir)
    assert lines.count() == 5
    parsed = incidents(lines.select(F.lit(0).cast("long").alias("seq"), F.lit(1).cast("long").alias("site_id"),
                                    F.lit(TS).alias("written_at"), "line"))
    assert parsed.where(F.col("llm_summary").isNull()).count() == 5


def _pgm(blobs, truncate=False):
    """A frame made up for the test: ``blobs`` bright rectangles, optionally cut short."""
    img = np.full((24, 32), 30, dtype=np.uint8)
    for i in range(blobs):
        img[2:6, 2 + i * 5:5 + i * 5] = 240
    data = b"P5\n32 24\n255\n" + img.tobytes()
    return data[:-100] if truncate else data


def test_person_counts(spark):
    frames = spark.createDataFrame([
        Row(path=f"file:/archive/cctv/site=5/cam=0{k}/20260302T030811199434Z_{k}.pgm", modificationTime=TS,
            length=len(_pgm(k)), content=bytearray(_pgm(k))) for k in range(4)]
        + [Row(path="file:/archive/cctv/site=5/cam=09/20260302T030811000001Z_77.pgm", modificationTime=TS,
               length=0, content=bytearray()),
           Row(path="file:/archive/cctv/site=5/cam=09/20260302T030811000002Z_78.pgm", modificationTime=TS,
               length=len(_pgm(2, True)), content=bytearray(_pgm(2, True)))])
    scanned = frame_scan(frames)
    got = {r.frame_id: (r.person_count, r.physical_score) for r in count_people(scanned).collect()}
    assert got == {0: (0, 0.0), 1: (1, 20.0), 2: (2, 40.0), 3: (3, 60.0), 78: (None, None)}
    assert scanned.where("frame_id = 1").first().captured_at == dt.datetime(2026, 3, 2, 3, 8, 11, 199434)
    assert bright_blob_detector()(b"oops") is None


def echo_generator():
    """A made-up stand-in model: repeats the prompt around a fixed continuation."""
    def generate(prompts, max_new_tokens):
        return [f"{p} \u2028 review the gateway {p}\x1f " for p in prompts]
    return generate


def test_narratives_are_clean(spark):
    inc = spark.createDataFrame([(1, 0, 5, 45.5, "ISOLATE-NETWORK"), (1, 0, 6, 70.0, "ISOLATE-NETWORK")],
                                "site_id long, partition int, offset long, fused_raw double, rl_action string")
    rows = narrate(inc, echo_generator).collect()
    assert [r.llm_summary for r in rows] == ["review the gateway"] * 2


def test_append_completes_a_run_cut_short(spark, scratch):
    log_dir = os.path.join(scratch, "log-crash")
    rows = spark.createDataFrame(
        [Row(site_id=1, partition=0, offset=i, timestamp="t", fused_score=1.0, rl_action="ALERT-ADMIN",
             assets=["Network-Gateway", "CCTV-Main"]) for i in range(3)])
    # A run that recorded its keys but stopped before writing the log lines.
    sinks.incident_line(rows).write.parquet(os.path.join(log_dir, "_ledger", "run=cut"))
    assert sinks.append_incidents_once(spark, rows, log_dir).count() == 0
    assert sinks.read_log_lines(spark, log_dir).count() == 3
