"""Streaming jobs over telemetry files arriving in a folder.

* ``start_ingest``       - every new file's rows into the day-partitioned race lake, exactly
  once; files that break the race contract go to a quarantine folder instead.
* ``start_gate_times``   - per-track nearest approach to the route start and finish as a
  stateful streaming aggregation without a watermark, so no sample is ever dropped as
  late; each micro-batch upserts the tracks it changed.
* ``start_stage_results``- each micro-batch stores its samples by track, recomputes the
  results of the tracks it touched from all of their stored samples, and upserts them
  (deleting tracks that no longer qualify).

All progress lives in the checkpoint folder given by the caller, so a stopped job resumes
where it stopped.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trackline.contracts import RACE, RESULT_METRIC
from trackline.operators.joins import join_small, store
from trackline.operators.nearest import nearest
from trackline.plans import tracks
from trackline.plans.staging import clean_telemetry, telemetry_typed
from trackline.plans.tracks import TRACK_KEYS
from trackline.functions.geo import point_distance
from trackline.functions.keys import concat_key
from trackline.sources.lake import schema_problems
from trackline.streaming.tables import BatchPartitionedTable, VersionedTable

# Files that one batch of the ingest takes at most; each one's columns are looked up.
FILES_PER_BATCH = 1000
# Parts of the stored samples that feed live results; a track is always in one part.
TRACK_PARTS = 64
QUARANTINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("problems", T.ArrayType(T.StringType())),
        T.StructField("arrived", T.DateType()),
    ]
)

GATES = T.StructType(
    [
        T.StructField("rider_slug", T.StringType()),
        T.StructField("stage_id", T.StringType()),
        T.StructField("start_time", T.DoubleType()),
        T.StructField("end_time", T.DoubleType()),
        T.StructField("start_distance", T.DoubleType()),
        T.StructField("end_distance", T.DoubleType()),
    ]
)

RESULTS = T.StructType(
    [T.StructField("id", T.StringType())]
    + [f for f in RESULT_METRIC.fields if f.name != "unique_key"]
    + [T.StructField("line", T.ArrayType(T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])))]
)


def telemetry_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream of race rows, typed by the race contract."""
    reader = spark.readStream.schema(RACE.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def arriving_files(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The path of every new file of a folder as a stream; contents are not read."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    return reader.option("maxFilesPerTrigger", files_per_batch).load(folder).select("path")


def file_problems(spark: SparkSession, path: str) -> list[str]:
    """How the columns that a Parquet file holds differ from the race contract; a file that cannot be read is one problem."""
    try:
        return schema_problems(spark.read.parquet(path), RACE)
    except (AnalysisException, Py4JJavaError) as error:
        return [f"cannot be read: {str(error).splitlines()[0]}"]


def start_ingest(
    files: DataFrame, lake_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Load ``arriving_files`` into the lake partitioned by updated_at, exactly once.

    Each file's own columns and types are compared with the contract before its rows are read.
    Files that differ are listed under ``quarantine_path`` (path, problems) and stay where they
    arrived, so that they can be mended and sent again; the other files of their batch load.
    """
    lake = BatchPartitionedTable(lake_path, RACE.schema, "updated_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        problems = {row["path"]: file_problems(spark, row["path"]) for row in batch.collect()}
        good = [path for path, found in problems.items() if not found]
        bad = [(path, found) for path, found in problems.items() if found]
        if good:
            lake.write_batch(telemetry_typed(spark.read.schema(RACE.schema).parquet(*good)), batch_id)
        if bad:
            BatchPartitionedTable(quarantine_path, QUARANTINE, "arrived").write_batch(
                spark.createDataFrame(bad, "path string, problems array<string>").withColumn("arrived", F.current_date()), batch_id
            )

    return _run(files.writeStream.foreachBatch(write), checkpoint, available_now)


def start_gate_times(
    stream: DataFrame, endpoints: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the gate table while telemetry streams in; late samples revise it."""
    samples = clean_telemetry(stream).select(*TRACK_KEYS, "time", "point")
    joined = join_small(samples, endpoints, ["stage_id"], "left")
    t = F.col("time")
    gates = joined.groupBy(*TRACK_KEYS).agg(
        nearest(point_distance("point", "start_point"), t).alias("s"),
        nearest(point_distance("point", "end_point"), t).alias("e"),
    ).select(
        *TRACK_KEYS,
        F.col("s.t").alias("start_time"),
        F.col("e.t").alias("end_time"),
        F.col("s.d").alias("start_distance"),
        F.col("e.d").alias("end_distance"),
    )
    table = VersionedTable(table_path, GATES)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, TRACK_KEYS, batch_id)

    return _run(gates.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def start_stage_results(
    stream: DataFrame,
    endpoints: DataFrame,
    dims: DataFrame,
    samples_path: str,
    results_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-rider stage results while telemetry streams in.

    Each batch's rows are stored (exactly once) with the other samples, partitioned by a hash
    of the track; the tracks the batch touched are recomputed from all their stored samples,
    reading only the partitions that hold them, and upserted by id. A touched track that no
    longer qualifies is deleted.
    """
    part = F.pmod(F.xxhash64(*TRACK_KEYS), F.lit(TRACK_PARTS)).cast("int")
    stored_samples = BatchPartitionedTable(samples_path, T.StructType([*RACE.schema.fields, T.StructField("track_part", T.IntegerType())]), "track_part")
    results = VersionedTable(results_path, RESULTS)
    # Neither table changes while the stream runs.
    endpoint_rows, dims_rows = endpoints.count(), dims.count()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = telemetry_typed(batch).withColumn("track_part", part)
        has_keys = F.col("rider_slug").isNotNull() & F.col("stage_id").isNotNull()
        # At most TRACK_PARTS numbers, which prune the stored samples.
        written = Observation("written-samples")
        stored_samples.write_batch(typed.observe(written, F.collect_set(F.when(has_keys, F.col("track_part"))).alias("parts")), batch_id)
        parts = list(written.get["parts"])
        touched = store(clean_telemetry(typed.where(has_keys)).select(*TRACK_KEYS).distinct(), "touched-tracks")
        touched_ids = touched.frame.select(concat_key("rider_slug", "stage_id").alias("id"))
        history = stored_samples.read(spark).where(F.col("track_part").isin(parts))
        samples = join_small(clean_telemetry(history), touched.frame, TRACK_KEYS, "left_semi", rows_at_most=touched.rows)
        gates = store(tracks.gate_times(samples, endpoints, endpoint_rows=endpoint_rows), "touched-gates")
        windows = tracks.timed_windows(samples, gates.frame, ["time", "point", "heartrate"], gates.rows)
        fresh = tracks.stage_results(tracks.window_summary(windows), dims, dims_rows)
        results.upsert(fresh, ["id"], batch_id, deleted=touched_ids)
        gates.remove()
        touched.remove()

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)
