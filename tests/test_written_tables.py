"""Jobs write their result tables and the records that they set aside."""

import pytest

from fusewatch.plans import queries
from tests.oracle import data_dir


@pytest.mark.parametrize("job, tables", [
    (queries.incident_flagship, ["incidents", "rejects"]), (queries.fused_events, ["events"]),
    (queries.threat_rejects, ["rejects"]), (queries.incident_log_rejects, ["rejects"]),
    (queries.dashboard_snapshot, ["snapshot", "audit_log", "score_series"])], ids=lambda x: getattr(x, "__name__", ""))
def test_tables_are_written(spark, tmp_path, job, tables):
    result = job(spark, data_dir("odd"), str(tmp_path))
    counts = {t: spark.read.parquet(f"{tmp_path}/fusewatch/{job.__name__}/*/{t}").count() for t in tables}
    assert result.count() == counts[tables[0]] and all(counts.values())
