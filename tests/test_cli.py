"""The command-line runner lists the jobs and writes a job's result."""

import glob
import json
import os

from fusewatch import cli
from tests.oracle import data_dir


def test_job_names_cover_batch_jobs():
    names = cli.job_names()
    for job in ("incident_flagship", "kpi_snapshot", "threat_decode", "fusion_stream"):
        assert job in names
    assert "incident_narratives" not in names


def test_runs_a_job(spark, scratch):
    out = os.path.join(scratch, "cli-kpi")
    assert cli.main(["kpi_snapshot", data_dir("sf0.001"), out, "--format", "json"]) == 0
    rows = [json.loads(line) for part in glob.glob(out + "/part-*.json") for line in open(part)]
    assert rows and {"site_id", "status", "entropy"} <= set(rows[0])
