"""Quality checks and analyses agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, reference_sql
from trackline.jobs import analyses

ANALYSES = [
    "check_not_null", "check_unique", "check_contract", "rider_data_tests", "preview_rows", "duplicate_samples",
    "track_inventory", "late_arrivals", "unmatched_tracks", "missing_partitions", "parse_birthday",
    "route_elevation_gain", "checkpoint_passing_times", "sample_gaps", "gps_jumps", "stop_periods", "power_curve",
    "haversine_table", "heartrate_zones", "stage_rankings", "cumulative_times", "results_with_riders",
    "team_stage_summary", "stage_coverage", "general_classification", "sprint_standings", "climb_efforts",
]
MODELS = ["filter_coordinates", "track_sensor_summary", "odometer_check", "track_timeseries", "metric_projection"]


@pytest.mark.parametrize("name", ["duplicate_samples", "stop_periods", "power_curve", "gps_jumps", "sample_gaps", "check_unique", "late_arrivals"])
def test_analysis_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches(getattr(analyses, name)(spark, odd_dir), odd_dir, reference_sql("trackline.plans", name))
