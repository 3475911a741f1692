"""The daily refresh: rows as the single jobs give them, and failures that stop only what depends on them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trackline.contracts import RESULT_SNAPSHOTS, ROUTE_SNAPSHOTS
from trackline.functions.partitions import RACE_END_DAY, RACE_FIRST_DAY
from trackline.jobs import lake as jobs
from trackline.jobs import models
from trackline.jobs.refresh import BUILT_FROM, Refresh, Sources
from trackline.session import scratch_dir
from trackline.sources.tables import Tables

DAYS = jobs._days(RACE_FIRST_DAY, RACE_END_DAY)


@pytest.fixture(scope="module")
def sources(spark, sf001) -> Sources:
    """The test tables; heights written as words in the sheet are left out, so that every source is accepted."""
    raw = Tables(spark, sf001)
    number = F.col("height").rlike(r"^\s*\d+(\.0)?\s*$")
    return Sources(raw.race, raw.riders.withColumn("height", F.when(number, F.col("height"))), raw.stages_info, raw.stage_routes)


@pytest.fixture(scope="module")
def refreshed(spark, sources):
    path = scratch_dir(spark, "refresh-test")
    return path, Refresh(spark, sources, path, DAYS).run()


def sheet_with(sources: Sources, **changed) -> Sources:
    return Sources(**{**sources.__dict__, **changed})


def test_every_table_is_built_with_the_rows_of_its_own_job(spark, sf001, sources, refreshed):
    _, report = refreshed
    assert {status for status, _ in report.values()} == {"built"} and list(report) == list(BUILT_FROM)
    race = sources.race.where(F.col("updated_at").between(DAYS[0], DAYS[-1]))
    assert report["race"][1] == race.count()
    assert report["riders"][1] == report["clean_riders"][1] == sources.riders.count()
    assert report["stages"][1] == report["route_points"][1] == sources.stage_routes.count()
    assert report["route_metrics"][1] == report["route_metrics_snapshot"][1] == sources.stages_info.count()
    assert report["stage_results"][1] == report["stage_results_snapshot"][1] > 0


def test_models_built_from_the_lake_equal_those_of_the_raw_tables(spark, sf001, refreshed):
    stored = spark.table("route_metrics").select("stage", "date", F.round("distance", 3))
    direct = models.route_metrics(spark, sf001).select("stage", "date", F.round("distance", 3))
    assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect()))


def test_a_bad_sheet_value_stops_only_what_is_built_from_it(spark, sources, refreshed):
    """A made-up latitude that is no number; the earlier tables stay as they were."""
    path, first = refreshed
    before = {t: sorted(map(str, spark.table(t).select("stage").collect())) for t in ("route_paths", "route_metrics")}
    info = sources.stages_info.withColumn("end_latitude", F.when(F.col("stage") == "4", F.lit("north")).otherwise(F.col("end_latitude")))
    refresh = Refresh(spark, sheet_with(sources, stages_info=info.limit(5)), path, DAYS[:1])
    report = refresh.run()
    broken = {"route_paths", "route_metrics", "stage_results", "stage_results_snapshot", "route_metrics_snapshot"}
    assert {t for t, (status, _) in report.items() if status == "failed"} == {"stages_info"}
    assert {t for t, (status, _) in report.items() if status == "skipped"} == broken
    assert all(report[t][1] is None for t in broken | {"stages_info"})
    assert report["race"] == first["race"]
    assert refresh.inputs.table("stages_info").count() == first["stages_info"][1]
    assert {t: sorted(map(str, spark.table(t).select("stage").collect())) for t in before} == before
    assert refresh.history("stage_results", RESULT_SNAPSHOTS).latest_id() == 1
    assert refresh.history("route_metrics", ROUTE_SNAPSHOTS).latest_id() == 1


def test_missing_columns_and_routes_no_longer_delivered(spark, sources, refreshed):
    path, first = refreshed
    changed = sheet_with(sources, race=sources.race.drop("heartrate"), stage_routes=sources.stage_routes.where("file_name <> '02.csv'"))
    refresh = Refresh(spark, changed, path, [dt.date(2023, 7, 5)])
    report = refresh.run()
    assert report["race"] == ("failed", None) and report["clean_telemetry"] == report["stage_results"] == ("skipped", None)
    assert refresh.inputs.table("race").count() == first["race"][1]
    assert report["stages"][1] == changed.stage_routes.count() < first["stages"][1]
    assert report["route_metrics_snapshot"][0] == "built"
    assert refresh.history("route_metrics", ROUTE_SNAPSHOTS).latest_id() == 2
