"""Physical plans of the flagship: JVM-only expressions, pruned and filtered scans,
map-side partial aggregation of gates, broadcast of checked-small sides."""

from __future__ import annotations

from trackline.jobs import models
from trackline.jobs.inputs import RaceInputs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_results_plan_stays_in_the_jvm_and_prunes_the_scan(spark, sf001):
    plan = _plan(models.stage_results(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    scan = [line for line in plan.splitlines() if "race.parquet" in line]
    assert scan, plan
    for line in scan:
        assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in line
        read = line.split("ReadSchema: ")[1]
        for unused in ("activity_id", "updated_at", "altitude", "watts", "cadence", "distance", "temp"):
            assert unused not in read, read


def test_stage_results_joins_the_stored_gate_table_by_broadcast_at_small_scale(spark, sf001):
    plan = _plan(models.stage_results(spark, sf001))
    assert "BroadcastHashJoin [rider_slug" in plan
    assert "partial_collect_list" in plan and "partial_avg" in plan


def test_gate_times_are_combined_map_side(spark, sf001):
    gates = RaceInputs(spark, sf001).gates
    plan = gates._jdf.queryExecution().executedPlan().toString()
    gates.collect()
    final = gates._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan or "partial_min" in final
    assert "BroadcastHashJoin" in final
