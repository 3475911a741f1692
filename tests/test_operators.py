"""Bucketed operators equal their brute-force definitions for any bucket width."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trackline.operators.ranking import position_in_group
from trackline.operators.sequence import time_slices, with_next

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=-50, max_value=200)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def _by_group(data):
    groups = {}
    for g, v in data:
        groups.setdefault(g, []).append(v)
    return {g: sorted(vs) for g, vs in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.sampled_from([1, 3, 7, 1000]))
def test_position_in_group_is_the_rank_in_the_group(spark, data, width):
    df = spark.createDataFrame(data, "g string, v long")
    got = {(r.g, r.v): r.pos for r in position_in_group(df, ["g"], "v", "pos", bucket_width=width).collect()}
    want = {(g, v): i for g, vs in _by_group(data).items() for i, v in enumerate(vs)}
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.sampled_from([1, 3, 7, 1000]))
def test_with_next_pairs_each_row_with_its_successor(spark, data, width):
    df = spark.createDataFrame(data, "g string, v long")
    got = {(r.g, r.v): r.next_v for r in with_next(df, ["g"], "v", ["v"], bucket_width=width).collect()}
    want = {}
    for g, vs in _by_group(data).items():
        for i, v in enumerate(vs):
            want[(g, v)] = vs[i + 1] if i + 1 < len(vs) else None
    assert got == want


def test_time_slices_copy_each_row_home_and_one_slice_back(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (12.5,)], "time double")
    got = sorted((r["time"], r["__slice"], r["__home"]) for r in time_slices(df, "time", 5.0).collect())
    assert got == [(0.0, -1, False), (0.0, 0, True), (5.0, 0, False), (5.0, 1, True), (12.5, 1, False), (12.5, 2, True)]


def test_standings_rank_across_buckets_with_shared_ties(spark):
    from trackline.operators.ranking import standings

    rows = [("a", 10.0), ("a", 10.0), ("a", 250.0), ("a", 65.0), ("a", 65.0), ("a", 66.0), ("b", 500.0), (None, 7.0), (None, -3.0)]
    got = standings(spark.createDataFrame(rows, "stage string, t double"), ["stage"], "t", bucket_width=60.0)

    def expected(stage, t):
        others = [v for s, v in rows if s == stage]
        return stage, t, 1 + sum(v < t for v in others), t - min(others)

    assert sorted(map(tuple, got.collect()), key=repr) == sorted((expected(*r) for r in rows), key=repr)
