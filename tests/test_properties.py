"""Randomised checks of the ordered operators against brute-force Python versions."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from fusewatch.operators.ordered import asof_latest, change_gate, id_chunk
from fusewatch.plans import dashboard as dash

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
BASE = dt.datetime(2026, 3, 2)

series = st.lists(st.tuples(st.integers(0, 2), st.sampled_from([1.0, 2.0, 2.5, 7.25, -0.0, 0.0])),
                  min_size=1, max_size=40)


@SETTINGS
@given(rows=series, width=st.integers(1, 9))
def test_change_gate_matches_brute_force(spark, rows, width):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, o long, v double").repartition(3)
    got = sorted(r.o for r in change_gate(df, ["k"], ["o"], "v", chunk=id_chunk(F.col("o"), width)).collect())
    want, last = [], {}
    for k, o, v in data:
        if k not in last or last[k] != v:
            want.append(o)
        last[k] = v
    assert got == sorted(want)
    again = change_gate(df.where(F.col("o").isin(got)), ["k"], ["o"], "v",
                        chunk=id_chunk(F.col("o"), width)).count()
    assert again == len(got)


readings_st = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(0, 9)), max_size=25)
events_st = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30)), min_size=1, max_size=25)


@SETTINGS
@given(readings=readings_st, events=events_st, chunk=st.sampled_from([60, 300, 3600]))
def test_asof_matches_brute_force(spark, readings, events, chunk):
    rd = [Row(site_id=s, ts=BASE + dt.timedelta(minutes=m), reading_id=i, person_count=c)
          for i, (s, m, c) in enumerate(readings)]
    ev = [Row(site_id=s, ts=BASE + dt.timedelta(minutes=m), offset=i, partition=0)
          for i, (s, m) in enumerate(events)]
    rdf = spark.createDataFrame(rd, "site_id long, ts timestamp_ntz, reading_id long, person_count int")
    edf = spark.createDataFrame(ev, "site_id long, ts timestamp_ntz, offset long, partition int")
    got = {r.offset: (r.reading.reading_id if r.reading else None)
           for r in asof_latest(edf, rdf, ["site_id"], chunk, reading_cols=["person_count"]).collect()}
    want = {}
    for e in ev:
        cands = [r for r in rd if r.site_id == e.site_id and r.ts <= e.ts]
        want[e.offset] = max(cands, key=lambda r: (r.ts, r.reading_id)).reading_id if cands else None
    assert got == want


@SETTINGS
@given(scores=st.lists(st.sampled_from([10.0, 20.5, 33.3, 50.0, 99.99]), min_size=1, max_size=30),
       width=st.integers(1, 7))
def test_entropy_stays_within_bounds(spark, scores, width):
    # Log lines made up for the test.
    lines = [Row(seq=i, site_id=1, written_at=BASE + dt.timedelta(seconds=i),
                 line='{"fused_score": %r, "rl_action": "ALERT-ADMIN"}' % s) for i, s in enumerate(scores)]
    metrics = dash.site_metrics(spark.createDataFrame(lines), chunk_ids=width).collect()
    for r in metrics:
        prefix = scores[: r.n]
        if r.n >= 5:
            counts = [prefix.count(v) for v in set(prefix)]
            exact = -sum(c / r.n * math.log(c / r.n) for c in counts)
            assert abs(r.entropy - exact) <= 0.0005 + 1e-12
            assert -1e-12 <= r.entropy <= round(math.log(r.n), 3) + 1e-12
        else:
            assert r.entropy == 0.0
