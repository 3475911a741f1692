"""Laws of the lake: reruns change nothing, other partitions survive, bad input never
replaces a table, retries never duplicate a snapshot, millisecond timestamps."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from trackline.contracts import RACE, RIDERS, text_schema
from trackline.jobs import lake as lake_jobs
from trackline.jobs.lake import backfill_days, extract_days, ingest_sheet
from trackline.sources import lake
from trackline.sources.tables import read_table


def _fresh(tmp_path) -> str:
    return str(tmp_path / uuid.uuid4().hex)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerunning_a_day_changes_nothing_and_leaves_other_days(spark, sf001, tmp_path):
    race = read_table(spark, sf001, "race")
    path = _fresh(tmp_path)
    d1, d2 = dt.date(2023, 7, 5), dt.date(2023, 7, 6)
    extract_days(race, path, [d1, d2])
    before = _rows(lake.read_table(spark, path, RACE.schema).where(F.col("updated_at") == d2))
    extract_days(race, path, [d1])
    first = _rows(lake.read_table(spark, path, RACE.schema).where(F.col("updated_at") == d1))
    extract_days(race, path, [d1])
    again = _rows(lake.read_table(spark, path, RACE.schema).where(F.col("updated_at") == d1))
    after = _rows(lake.read_table(spark, path, RACE.schema).where(F.col("updated_at") == d2))
    assert first == again and len(first) == race.where(F.col("updated_at") == d1).count()
    assert before == after and len(after) > 0


def test_rerunning_a_day_without_rows_empties_it(spark, sf001, tmp_path):
    race = read_table(spark, sf001, "race")
    path = _fresh(tmp_path)
    day = dt.date(2023, 7, 5)
    extract_days(race, path, [day])
    assert lake.read_table(spark, path, RACE.schema).where(F.col("updated_at") == day).count() > 0
    extract_days(race.where(F.col("updated_at") != day), path, [day])
    assert lake.read_table(spark, path, RACE.schema).where(F.col("updated_at") == day).count() == 0


def test_source_missing_a_contract_column_is_rejected(spark, sf001, tmp_path):
    race = read_table(spark, sf001, "race").drop("heartrate")
    with pytest.raises(lake.ContractViolation):
        extract_days(race, _fresh(tmp_path), [dt.date(2023, 7, 5)])


def test_bad_sheet_values_keep_the_previous_table(spark, sf001, tmp_path):
    path = _fresh(tmp_path)
    good = read_table(spark, sf001, "riders")
    _, problems = ingest_sheet(good, RIDERS, path)
    assert problems == {}
    stored = lake.read_table(spark, path, RIDERS.schema).count()
    # Made-up rows for the test: a height written as a word and a weight with a decimal comma.
    bad = spark.createDataFrame(
        [("A B", "a-b", "1", "t", "FRA", None, "tall", "70,5", None), ("C D", "c-d", "2.0", "t", "FRA", "9", "180.0", "NA", None)],
        text_schema(RIDERS),
    )
    rows, problems = ingest_sheet(bad, RIDERS, path)
    assert problems == {"height": 1, "weight": 1}
    assert lake.read_table(spark, path, RIDERS.schema).count() == stored
    typed = {r.slug: r for r in rows.collect()}
    assert typed["c-d"].bib == 2 and typed["c-d"].height == 180 and typed["c-d"].weight is None


def test_strict_millis_fails_on_sub_millisecond_timestamps(spark):
    df = spark.sql("SELECT TIMESTAMP '2023-08-09 06:00:00.123456' AS t")
    assert lake.millis(df).first()[0] == dt.datetime(2023, 8, 9, 6, 0, 0, 123000)
    with pytest.raises(Exception):
        lake.millis(df, strict=True).collect()


def test_strict_round_trip_rejects_sub_millisecond_timestamps(spark, tmp_path):
    df = spark.sql("SELECT 1L AS k, TIMESTAMP '2023-08-09 06:00:00.000500' AS t")
    with pytest.raises(Exception):
        lake.write_table(df, _fresh(tmp_path), "t", strict=True)
    lake.write_table(df, _fresh(tmp_path), "t")


def test_files_hold_millisecond_timestamps(spark, tmp_path):
    import pyarrow.parquet as pq

    path = _fresh(tmp_path)
    lake.write_table(spark.sql("SELECT TIMESTAMP '2023-08-09 06:00:00.123456' AS t"), path, "t")
    file = next(f for f in (tmp_path / path).glob("part-*"))
    assert str(pq.read_schema(file).field("t").type).startswith("timestamp[ms")


def test_partition_profiles_survive_reruns_of_other_days(spark, sf001, tmp_path):
    race, path = read_table(spark, sf001, "race"), _fresh(tmp_path)
    d1, d2, quiet = dt.date(2023, 7, 5), dt.date(2023, 7, 6), dt.date(1999, 1, 1)
    extract_days(race, path, [d1, d2, quiet])
    extract_days(race.limit(0), path, [d2])
    rows = {day: p["row_count"] for day, p in lake.partition_profiles(spark, path).items()}
    assert rows == {str(d1): race.where(F.col("updated_at") == d1).count(), str(d2): 0, str(quiet): 0}


def test_a_stopped_backfill_goes_on_with_the_days_left(spark, sf001, tmp_path, monkeypatch):
    race, path = read_table(spark, sf001, "race"), _fresh(tmp_path)
    days = [dt.date(2023, 7, d) for d in range(3, 9)]
    extracted = []

    def stopping(source, lake_path, some):
        if len(extracted) == 2:
            raise RuntimeError("stopped")
        extracted.append(some)
        return extract_days(source, lake_path, some)

    monkeypatch.setattr(lake_jobs, "extract_days", stopping)
    with pytest.raises(RuntimeError):
        backfill_days(race, path, days, days_per_job=2)
    extracted.clear()
    backfill_days(race, path, days, days_per_job=2)
    assert extracted == [days[4:]]
    got = lake.read_table(spark, path, RACE.schema)
    assert got.count() == race.where(F.col("updated_at").isin(days)).count()


def test_catalog_tables_keep_column_comments(spark, tmp_path):
    path = _fresh(tmp_path)
    lake.write_table(spark.createDataFrame([], RIDERS.schema), path, "riders")
    lake.register_table(spark, "commented_riders", path, RIDERS.schema)
    comments = {f.name: f.metadata.get("comment") for f in spark.table("commented_riders").schema}
    assert comments == {name: comment or None for name, _, comment in RIDERS.describe()}
