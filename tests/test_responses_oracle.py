"""Policy reviews and the blocklist against their reference SQL, on stored tables."""

import pytest

from fusewatch.plans import incidents as inc
from fusewatch.plans import responses
from fusewatch.plans import responses_sql as ref
from fusewatch.sources import feeds
from fusewatch.sources.tables import read_table
from tests.oracle import assert_matches, data_dir, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ctx(request, spark):
    d = data_dir(request.param)
    return d, read_table(spark, d, "threat_messages"), read_table(spark, d, "camera_readings")


def test_lockdown_episodes(ctx):
    d, raw, readings = ctx
    got = responses.lockdown_episodes(raw, readings, chunk_seconds=3600)
    assert assert_matches(got, duck(d, ref.LOCKDOWN_EPISODES_SQL), ["partition", "offset"]) > 10


def test_policy_backtest(ctx):
    d, raw, readings = ctx
    got = responses.policy_backtest(raw, readings, chunk_seconds=7200)
    assert_matches(got, duck(d, ref.POLICY_BACKTEST_SQL),
                   ["camera_percent", "isolate_above", "lockdown_above", "site_id"])


def test_threat_campaigns(ctx):
    d, raw, readings = ctx
    assert_matches(responses.threat_campaigns(inc.fused_events(raw, readings)), duck(d, ref.THREAT_CAMPAIGNS_SQL),
                   ["host", "started_at"])


def test_url_hosts(spark):
    urls = ["http://User:pw@Bad.Example:8080/a?b", "x://[::1]:80#f", "no host", "ftp:///path", "a://b/://c", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(responses.url_host(df.u)).collect()] == ["bad.example", "[::1]", "", "", "b", None]


def test_blocklist(spark, ctx):
    d = ctx[0]
    assert assert_matches(feeds.blocklist(read_table(spark, d, "feed_downloads")), duck(d, ref.BLOCKLIST_SQL), ["url"]) > 10
