"""Sketch-based aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from trackline.jobs import analyses
from trackline.sources.tables import read_table


def test_distinct_riders_estimate(spark, sf01):
    race = read_table(spark, sf01, "race").where(F.col("stage_id").isNotNull())
    exact = {r.stage_id: r.n for r in race.groupBy("stage_id").agg(F.count_distinct("rider_slug").alias("n")).collect()}
    got = {r.stage_id: r.riders_estimate for r in analyses.approx_distinct_riders(spark, sf01).collect()}
    assert set(got) == set(exact)
    for stage, n in exact.items():
        if n < 100:
            assert got[stage] == n
        else:
            assert abs(got[stage] - n) <= 0.05 * n


def test_sensor_quantiles_rank_and_value_error(spark, sf01):
    race = read_table(spark, sf01, "race")
    got = analyses.approx_sensor_quantiles(spark, sf01).collect()
    assert got
    for row in got:
        values = sorted(
            v[0] for v in race.where((F.col("stage_id") == row.stage_id) & F.col(row.metric).isNotNull() & ~F.isnan(row.metric))
            .select(row.metric).collect()
        )
        n = len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
            exact = values[exact_rank - 1]
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
            assert abs(est - exact) <= 0.05 * abs(exact)
