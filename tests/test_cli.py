"""The command-line runner finds jobs by name and stores their result."""

from __future__ import annotations

import pytest

from trackline.__main__ import find_job, main
from trackline.jobs import models


def test_finds_jobs_and_rejects_unknown_names():
    assert find_job("route_metrics") is models.route_metrics
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job_into_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "route_metrics")
    main(["route_metrics", sf001, out])
    assert spark.read.parquet(out).count() == models.route_metrics(spark, sf001).count()
