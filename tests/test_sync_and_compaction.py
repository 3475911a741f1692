"""Laws of the source sync and of compaction: only differences are written, and a stop anywhere loses nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trackline.contracts import RACE
from trackline.jobs.lake import extract_days
from trackline.jobs.sync import day_fingerprints, sync_days
from trackline.plans.staging import telemetry_typed
from trackline.sources import lake
from trackline.sources.tables import file_names, read_table
from trackline.streaming import tables as streaming_tables
from trackline.streaming.tables import BatchPartitionedTable

DAYS = [dt.date(2023, 7, d) for d in range(3, 9)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sync_writes_differing_days_only_and_then_none(spark, sf001, tmp_path):
    race, path = read_table(spark, sf001, "race"), str(tmp_path / "lake")
    day = F.col("updated_at")
    old = race.where(day.isin(DAYS[:4])).withColumn("heartrate", F.when(day == DAYS[1], None).otherwise(F.col("heartrate")))
    twice = old.unionByName(old.where(day == DAYS[2]))
    extract_days(twice, path, DAYS)
    source = race.where(day != DAYS[3])
    untouched = set(file_names(spark, f"{path}/updated_at={DAYS[0]}"))
    statuses = [r["status"] for r in sync_days(source, path, DAYS).orderBy("updated_at").collect()]
    assert statuses == ["unchanged", "replaced", "replaced", "cleared", "added", "added"]
    assert set(file_names(spark, f"{path}/updated_at={DAYS[0]}")) == untouched
    stored = lake.read_table(spark, path, RACE.schema).select(*RACE.column_names)
    assert _rows(stored) == _rows(telemetry_typed(source.where(day.isin(DAYS))))
    assert {r["status"] for r in sync_days(source, path, DAYS).collect()} == {"unchanged"}


def test_fingerprints_tell_apart_repeats_and_moved_values(spark, sf001):
    """Made-up changes that keep the number of rows, or the set of values."""
    day = read_table(spark, sf001, "race").where((F.col("updated_at") == DAYS[0]) & F.col("cadence").isNotNull()).limit(20)
    print_of = lambda df: day_fingerprints(df).first()["fingerprint"]
    half, rest = day.where("time % 2 = 0"), day.where("time % 2 = 1")
    assert print_of(half.unionByName(rest)) == print_of(rest.unionByName(half))
    assert print_of(day.unionByName(day)) != print_of(day)
    moved = [day.withColumn(a, F.lit(7.0)).withColumn(b, F.lit(None).cast("double")) for a, b in (("watts", "cadence"), ("cadence", "watts"))]
    assert print_of(moved[0]) != print_of(moved[1])


@pytest.fixture
def streamed(spark, sf001, tmp_path):
    """A lake of 6 batches with several files a day, one day's rows without their day, and the rows in it."""
    race = telemetry_typed(read_table(spark, sf001, "race")).withColumn("updated_at", F.expr("nullif(updated_at, DATE '2023-07-03')"))
    table, part = BatchPartitionedTable(str(tmp_path / "lake"), RACE.schema, "updated_at"), F.pmod(F.xxhash64(*race.columns), F.lit(6))
    for k in range(6):
        table.write_batch(race.where(part == k).repartition(2), k)
    return table, race, part


def files_per_day(frame) -> dict:
    counted = frame.select("updated_at", F.col("_metadata.file_path").alias("f")).distinct().groupBy("updated_at").count()
    return {r[0]: r[1] for r in counted.collect()}


def test_compaction_keeps_rows_and_leaves_one_small_file_a_day(spark, streamed):
    table, race, part = streamed
    assert table.compact(spark, up_to=3)
    assert _rows(table.read(spark)) == _rows(race)
    table.write_batch(race.where(part == 3), 3)  # the stream replays a batch that is compacted already
    assert _rows(table.read(spark)) == _rows(race)
    table.compact(spark)
    stored = table._read_versions(spark, table._compacted(spark)["versions"])
    assert set(files_per_day(stored).values()) == {1} and None in files_per_day(stored)
    assert len(table.read(spark).inputFiles()) == len(files_per_day(stored))
    assert table.compact(spark) == [] and _rows(table.read(spark)) == _rows(race)
    table.write_batch(race.limit(5), 6)
    assert table.read(spark).count() == race.count() + 5


def test_files_reach_half_the_target(spark, streamed):
    table, race, _ = streamed
    table.compact(spark, target_bytes=6000)
    versions = table._compacted(spark)["versions"]
    assert _rows(table.read(spark)) == _rows(race)
    assert all(sum(size < 3000 for size in table._file_sizes(spark, name, version)) <= 1 for name, version in versions.items())


def test_file_sizes_are_found_without_reading_rows(spark, streamed, monkeypatch):
    table, race, _ = streamed
    plans, collect = [], type(race).collect

    def noted(frame):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return collect(frame)

    with monkeypatch.context() as patch:
        patch.setattr(type(race), "collect", noted)
        assert table.compact(spark, up_to=3)
    assert plans and not any("FileScan parquet" in plan for plan in plans)


def test_no_task_writes_more_than_one_file(spark, streamed):
    table, _, _ = streamed
    table.compact(spark)
    stored = table._read_versions(spark, table._compacted(spark)["versions"]).inputFiles()
    tasks = [path.rsplit("/part-", 1)[1][:5] for path in stored]
    assert len(tasks) > 5 and len(set(tasks)) == len(tasks)


def test_a_batch_that_lands_during_a_compaction_is_read_once(spark, streamed, monkeypatch):
    table, race, _ = streamed
    listed = table._batch_sizes

    def landing(*args):
        sizes = listed(*args)
        table.write_batch(race.limit(5), 6)
        return sizes

    with monkeypatch.context() as patch:
        patch.setattr(table, "_batch_sizes", landing)
        table.compact(spark)
    assert table.read(spark).count() == race.count() + 5


@pytest.mark.parametrize("step", ["_write_version", "_file_sizes", "commit"])
def test_a_stopped_compaction_changes_nothing(spark, streamed, monkeypatch, step):
    table, race, _ = streamed

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(*((streaming_tables, "write_whole_file", stop) if step == "commit" else (table, step, stop)))
        with pytest.raises(KeyboardInterrupt):
            table.compact(spark)
    assert _rows(table.read(spark)) == _rows(race)
    table.compact(spark)
    assert _rows(table.read(spark)) == _rows(race)
