"""Erasing a person leaves no trace in the files, and the catalog shows tables as they are stored and described."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from trackline.contracts import RACE, RESULT_SNAPSHOTS, RIDERS
from trackline.jobs import erasure
from trackline.jobs import lake as lake_jobs
from trackline.jobs.erasure import StoredTables, erase_rider
from trackline.operators.joins import materialize
from trackline.sources import lake


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_erasure_removes_a_person_under_every_key_and_nobody_else(spark, tmp_path):
    """Made-up people: one with a slug, two tracker ids and rows without a day; another with a similar slug."""
    stored = StoredTables(*(str(tmp_path / name) for name in ("race", "riders", "versions")))
    race = [(rider, day) for rider in ("Ann-Lee", "77", " 88 ", "ann-lee-2", "99", None) for day in ("2023-07-03", "2023-07-04", None)] + [("77", "2023-07-05"), ("99", "2023-07-06")]
    samples = spark.createDataFrame(race, "rider_slug string, day string").withColumn("updated_at", F.to_date("day"))
    samples = samples.select(*(F.col(f.name) if f.name in samples.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RACE.schema))
    people = [("Ann", "ann-lee", "77"), ("Ann", "ANN-LEE ", "88"), ("Bo", "ann-lee-2", "99"), ("Cy", "cy", None), ("Di", "di", None)]
    riders = spark.createDataFrame(people, "name string, slug string, strava string")
    riders = riders.select(*(F.col(f.name) if f.name in riders.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RIDERS.schema))
    keys = [(1, "77-05", None), (1, "ann-lee-2-05", "ann-lee-2"), (2, "x", "88"), (3, None, None)]
    versions = spark.createDataFrame(keys, "snapshot_id long, unique_key string, rider_slug string")
    versions = versions.select(*(F.col(f.name) if f.name in versions.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RESULT_SNAPSHOTS))
    lake.write_table(samples, stored.race, "race", "updated_at")
    lake.write_table(riders, stored.riders, "riders")
    lake.write_table(versions, stored.result_snapshots, "result_snapshots", "snapshot_id")
    untouched = glob.glob(f"{stored.race}/updated_at=2023-07-06/part-*")

    assert _rows(erase_rider(spark, stored, " Ann-LEE")) == [("race", 10, 10), ("result_snapshots", 2, 2), ("riders", 2, 3)]
    assert glob.glob(f"{stored.race}/updated_at=2023-07-06/part-*") == untouched
    kept = lake.read_table(spark, stored.race, RACE.schema).select(*RACE.column_names)
    assert _rows(kept) == _rows(samples.where("rider_slug in ('ann-lee-2', '99') or rider_slug is null"))
    text = b"".join(open(f, "rb").read() for f in glob.glob(f"{tmp_path}/r*/**/*", recursive=True) if f.endswith((".parquet", ".txt")))
    assert b"Ann-Lee" not in text and b" 88 " not in text and b"ann-lee-2" in text
    assert {r["removed_rows"] for r in erase_rider(spark, stored, "ann-lee").collect()} == {0}


def test_erasure_stores_no_copy_of_partitioned_tables(spark, tmp_path, monkeypatch):
    """Made-up rows: one day keeps rows, one ends empty, and all rows without a day are removed."""
    path, copies = str(tmp_path / "race"), []
    rows = [("gone", "2023-07-03"), ("kept", "2023-07-03"), ("kept", "2023-07-03"), (None, "2023-07-03"), ("gone", "2023-07-04"), ("gone", None), ("kept", "2023-07-05")]
    samples = spark.createDataFrame(rows, "rider_slug string, day string").select("rider_slug", F.to_date("day").alias("updated_at"))
    lake.write_table(samples, path, "race", "updated_at")
    monkeypatch.setattr(erasure, "materialize", lambda df, label: copies.append(label) or materialize(df, label))
    stored = lake.read_table(spark, path, samples.schema)
    held = F.coalesce(F.col("rider_slug") == "gone", F.lit(False))
    assert erasure._rewrite_partitions(stored, path, "race", "updated_at", held) == (3, 4)
    assert _rows(lake.read_table(spark, path, samples.schema)) == _rows(samples.where(~held))
    whole = spark.read.schema("value string, of string").text(f"{path}/_profile").where("of is null").first()["value"]
    assert json.loads(whole)["row_count"] == 4
    assert copies == []


def test_dictionary_comes_from_the_catalog_and_survives_registering_again(spark, sf001):
    first, again = _rows(lake_jobs.lake_data_dictionary(spark, sf001)), _rows(lake_jobs.lake_data_dictionary(spark, sf001))
    assert first == again and len(first) == sum(len(c.schema) for c in (RACE, RIDERS, lake_jobs.STAGES, lake_jobs.STAGES_INFO))
    assert all(text and text.strip() for row in first for text in row)
    assert ("race", "stage_id", "bigint") in {row[:3] for row in first}


def test_external_tables_show_the_rows_of_their_files(spark, sf001, monkeypatch):
    loaded = lake_jobs.load_lake(spark, sf001)
    monkeypatch.setattr(lake_jobs, "load_lake", lambda *_: loaded)
    columns = lake_jobs.lake_external_tables(spark, sf001)
    for name, (path, contract, _) in loaded.items():
        stored = lake.read_table(spark, path, contract.schema).select(*contract.column_names)
        assert _rows(spark.table(name).select(*contract.column_names)) == _rows(stored)
        assert columns.where(F.col("table_name") == name).count() == len(contract.schema)


def test_full_build_stores_every_model_as_its_job_gives_it(spark, sf001):
    from trackline.jobs import models

    for row in lake_jobs.models_full_build(spark, sf001).collect():
        job = getattr(models, row["model"])(spark, sf001)
        stored = spark.table(row["model"])
        assert row["rows"] == stored.count() == job.count()
        assert stored.columns == job.columns
