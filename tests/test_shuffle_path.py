"""With broadcasts ruled out, jobs take their shuffle joins and still give the same rows."""

from __future__ import annotations

import pytest
from trackline.jobs import analyses
from trackline.operators import joins
from trackline.plans import matching


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(matching, "LISTED_MAX", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    if adaptive is None:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    else:
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", adaptive)


def test_road_groups_without_broadcasts(spark, sf001, request):
    """Long routes have too many listed vertices to ship: samples then meet them in a shuffle join."""
    usual = sorted(analyses.road_groups(spark, sf001).collect())
    request.getfixturevalue("no_broadcasts")
    df = analyses.road_groups(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert usual and sorted(df.collect()) == usual
