"""Streaming ingest: exactly once across a restart, and a replayed batch never duplicates."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from trackline.contracts import RACE
from trackline.jobs.inputs import RaceInputs
from trackline.plans import tracks
from trackline.plans.staging import clean_telemetry, telemetry_typed
from trackline.sources.tables import read_table
from trackline.streaming import live
from trackline.streaming.tables import BatchPartitionedTable, VersionedTable


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_survives_a_restart_exactly_once(spark, sf001, tmp_path):
    race = read_table(spark, sf001, "race")
    source, lake, quarantine, checkpoint = (str(tmp_path / n) for n in ("src", "lake", "quarantine", "ck"))
    wave = F.pmod(F.xxhash64(*race.columns), F.lit(2))
    for part in (0, 1):
        race.where(wave == part).repartition(3).write.mode("append").parquet(source)
        query = live.start_ingest(live.arriving_files(spark, source, files_per_batch=2), lake, quarantine, checkpoint)
        query.awaitTermination()
    got = BatchPartitionedTable(lake, RACE.schema, "updated_at").read(spark)
    assert _rows(got) == _rows(telemetry_typed(race))


def test_files_that_break_the_contract_are_quarantined_and_the_others_load(spark, sf001, tmp_path):
    race = read_table(spark, sf001, "race").limit(50)
    source, lake, quarantine, checkpoint = (str(tmp_path / n) for n in ("src", "lake", "quarantine", "ck"))
    # Deliberately broken files, made up for the test: a missing column, text for a number, no Parquet at all.
    for rows in (race, race.drop("heartrate"), race.withColumn("time", F.lit("noon"))):
        rows.coalesce(1).write.mode("append").parquet(source)
    (tmp_path / "src" / "cut-short.parquet").write_bytes(b"PAR1")
    live.start_ingest(live.arriving_files(spark, source), lake, quarantine, checkpoint).awaitTermination()
    assert _rows(BatchPartitionedTable(lake, RACE.schema, "updated_at").read(spark)) == _rows(telemetry_typed(race))
    listed = BatchPartitionedTable(quarantine, live.QUARANTINE, "arrived").read(spark).collect()
    problems = sorted(p.split(":")[0] for row in listed for p in row["problems"])
    assert problems == ["cannot be read", "column time is string, expected double", "missing column heartrate"]


def test_replaying_a_batch_overwrites_its_own_files(spark, sf001, tmp_path):
    race = telemetry_typed(read_table(spark, sf001, "race"))
    table = BatchPartitionedTable(str(tmp_path / uuid.uuid4().hex), RACE.schema, "updated_at")
    table.write_batch(race, 0)
    table.write_batch(race, 0)
    assert table.read(spark).count() == race.count()


def test_versioned_upserts_replace_changed_keys(spark, tmp_path):
    schema = "k string, v long"
    table = VersionedTable(str(tmp_path / "t"), spark.createDataFrame([], schema).schema)
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), ["k"], 0)
    table.upsert(spark.createDataFrame([("b", 2), (None, 2)], schema), ["k"], 1)
    table.upsert(spark.createDataFrame([("b", 2), (None, 2)], schema), ["k"], 1)
    assert sorted((tuple(r) for r in table.read(spark).collect()), key=repr) == sorted([("a", 1), ("b", 2), (None, 2)], key=repr)


def test_a_key_may_hold_several_rows_of_its_latest_batch(spark, tmp_path):
    schema = "k string, v long"
    table = VersionedTable(str(tmp_path / "t"), spark.createDataFrame([], schema).schema)
    table.upsert(spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], schema), ["k"], 0)
    table.upsert(spark.createDataFrame([("a", 3), ("a", 4)], schema), ["k"], 1)
    keys = spark.createDataFrame([("b",)], "k string")
    table.upsert(spark.createDataFrame([], schema), ["k"], 2, deleted=keys)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 3), ("a", 4)]


def test_deleted_keys_among_the_changes_keep_their_new_rows(spark, tmp_path):
    schema = "k string, v long"
    table = VersionedTable(str(tmp_path / "t"), spark.createDataFrame([], schema).schema)
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1), (None, 1), ("c", 1)], schema), ["k"], 0)
    touched = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("d",)], "k string")
    table.upsert(spark.createDataFrame([("a", 2), ("a", 2), (None, 2)], schema), ["k"], 1, deleted=touched)
    assert _rows(table.read(spark)) == sorted([("a", 2), ("a", 2), (None, 2), ("c", 1)], key=repr)


def test_upsert_computes_the_changes_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(k):
        computed.add(1)
        return k

    schema = "k string, v long"
    table = VersionedTable(str(tmp_path / "t"), spark.createDataFrame([], schema).schema)
    changes = spark.createDataFrame([("a", 1), ("b", 1)], schema).withColumn("k", F.udf(counted, "string").asNondeterministic()("k"))
    table.upsert(changes, ["k"], 0, deleted=spark.createDataFrame([("b",), ("c",)], "k string"))
    assert _rows(table.read(spark)) == [("a", 1), ("b", 1)]
    assert computed.value == 2


def test_live_results_follow_late_samples_and_rows_without_keys(spark, sf001, tmp_path):
    """Samples arrive in two waves, some without a rider or a stage, some twice."""
    inputs = RaceInputs(spark, sf001)
    race = read_table(spark, sf001, "race")
    race = race.unionByName(race.limit(40)).unionByName(race.limit(20).withColumn("rider_slug", F.lit(None).cast("string")))
    race = race.unionByName(race.limit(20).withColumn("stage_id", F.lit(None).cast("long"))).localCheckpoint()
    source, samples, results, checkpoint = (str(tmp_path / n) for n in ("src", "samples", "results", "ck"))
    wave = F.pmod(F.xxhash64("time"), F.lit(2))
    for part in (0, 1):
        race.where(wave == part).repartition(2).write.mode("append").parquet(source)
        stream = live.telemetry_stream(spark, source, files_per_batch=1)
        live.start_stage_results(stream, inputs.endpoints, inputs.dims, samples, results, checkpoint).awaitTermination()
    inputs.samples = clean_telemetry(race)
    windows = inputs.windows(["time", "point", "heartrate"])
    expected = tracks.stage_results(tracks.window_summary(windows), inputs.dims)
    columns = ["id", "date", "duration", "min_heartrate", "max_heartrate", "speed", "line"]
    got = VersionedTable(results, live.RESULTS).read(spark).select(*columns)
    assert got.count() > 5 and _rows(got) == _rows(expected.select(*columns))
