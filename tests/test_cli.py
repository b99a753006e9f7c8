"""The command-line runner."""

from __future__ import annotations

import os

from rowtide.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_jobs_taking_a_folder(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "current_state" in listed and "deliver_alerts" not in listed
    assert "current_state" in jobs() and "stream_land_feed" in jobs()


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = os.path.join(scratch, "state")
    assert main(["captured_tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 8
