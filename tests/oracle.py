"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ["threat_messages", "camera_readings", "camera_frames", "feed_downloads",
          "fusion_files", "incident_log"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(spark_df) -> list[dict]:
    return spark_df.toArrow().to_pylist()


def assert_matches(spark_df, expected: list[dict], key: list[str], rel: float = 1e-9,
                   columns: list[str] | None = None) -> int:
    """Assert equal row sets (by ``key``) and equal values; returns the row count."""
    got = rows_of(spark_df) if not isinstance(spark_df, list) else spark_df
    cols = columns or (list(got[0].keys()) if got else [])
    if expected:
        missing = [c for c in cols if c not in expected[0]]
        assert not missing, f"reference lacks columns {missing}"
    g = {tuple(_norm(r[k]) for k in key): r for r in got}
    e = {tuple(_norm(r[k]) for k in key): r for r in expected}
    assert len(g) == len(got), "duplicate keys in result"
    assert len(e) == len(expected), "duplicate keys in reference"
    only_g = set(g) - set(e)
    only_e = set(e) - set(g)
    assert not only_g and not only_e, (
        f"row sets differ: {len(only_g)} extra, {len(only_e)} missing; "
        f"extra {list(only_g)[:3]} missing {list(only_e)[:3]}")
    bad = []
    for k, row in g.items():
        for c in cols:
            if not _same(_norm(row[c]), _norm(e[k][c]), rel):
                bad.append((k, c, row[c], e[k][c]))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:5]}"
    return len(g)
