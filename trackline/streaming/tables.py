"""Tables written by streaming jobs, exactly once across restarts.

Every micro-batch writes only under its own batch id, replacing whatever an earlier attempt
of the same batch left, so a batch replayed after a crash produces the same files again
instead of duplicates:

* ``BatchPartitionedTable`` - an append-only table partitioned by a data column and by the
  batch id (``updated_at=D/batch_id=N``); a replayed batch overwrites its own partitions.
  ``compact`` rewrites the many small files of finished batches into few large ones.
* ``VersionedTable`` - a keyed table maintained by upserts; each batch writes its changed
  rows and tombstones under ``batch_id=N``, and readers keep each key's latest entry.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.sources.lake import NULL_PARTITION
from trackline.sources.tables import file_names, matching_paths, path_exists, write_whole_file

BATCH = "batch_id"
TARGET_FILE_BYTES = 128 << 20


def finished_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The last batch that the stream with this checkpoint folder has finished."""
    return max((int(name) for name in file_names(spark, f"{checkpoint}/commits") if name.isdigit()), default=None)


class BatchPartitionedTable:
    def __init__(self, path: str, schema: T.StructType, partition_by: str):
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Replace this batch's partitions with the batch rows (idempotent per batch id)."""
        rows = batch.select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(batch_id).cast("long"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_by, BATCH)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed rows, with the declared schema (partition columns typed by it)."""
        compacted = self._compacted(spark)
        streamed = self._streamed(spark, compacted["up_to"]).select(*self.schema.fieldNames())
        return self._read_versions(spark, compacted["versions"]).unionByName(streamed) if compacted["versions"] else streamed

    def _folders(self, spark: SparkSession, after: int) -> list[str]:
        """Folders with the batches after ``after``; files of earlier ones are not even listed."""
        if after < 0:
            return [self.path] if path_exists(spark, self.path) else []
        found = matching_paths(spark, f"{self.path}/{self.partition_by}=*/{BATCH}=*")
        return [path for path in found if int(path.rsplit("=", 1)[1]) > after]

    def _streamed(self, spark: SparkSession, after: int) -> DataFrame:
        """Rows of the batches after ``after``."""
        full, folders = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())]), self._folders(spark, after)
        return spark.read.schema(full).option("basePath", self.path).parquet(*folders) if folders else spark.createDataFrame([], full)

    def _batch_sizes(self, spark: SparkSession, after: int, up_to: int | None) -> list[Row]:
        """Bytes in files per partition and batch, taken from the files' lengths, so that no row is read."""
        folders = self._folders(spark, after)
        if not folders:
            return []
        fields = T.StructType.fromDDL("path string, modificationTime timestamp, length long, content binary").fields
        full = T.StructType([*fields, self.schema[self.partition_by], T.StructField(BATCH, T.LongType())])
        files = spark.read.format("binaryFile").schema(full).option("basePath", self.path).load(folders)
        taken = files.where(F.col(BATCH) <= (up_to if up_to is not None else 2**62))
        return taken.groupBy(self.partition_by, BATCH).agg(F.sum("length").alias("bytes")).collect()

    def _compacted(self, spark: SparkSession) -> dict:
        """The latest compaction: the last batch in it, and the version that holds each partition."""
        names = [name for name in file_names(spark, f"{self.path}/_compacted/_commits") if name.isdigit()]
        if not names:
            return {"number": 0, "up_to": -1, "versions": {}}
        record = spark.read.text(f"{self.path}/_compacted/_commits/{names[-1]}", wholetext=True).first()[0]
        return {"number": int(names[-1]), **json.loads(record)}

    def _read_versions(self, spark: SparkSession, versions: dict[str, str]) -> DataFrame:
        root = f"{self.path}/_compacted"
        paths = [f"{root}/{self.partition_by}={value}/version={version}" for value, version in versions.items()]
        full = T.StructType(self.schema.fields + [T.StructField("version", T.StringType())])
        return spark.read.schema(full).option("basePath", root).parquet(*paths).select(*self.schema.fieldNames())

    def compact(self, spark: SparkSession, target_bytes: int = TARGET_FILE_BYTES, up_to: int | None = None) -> list[str]:
        """Rewrite the files of all batches up to ``up_to`` (default: all) into files of about ``target_bytes``.

        Pass ``finished_batch`` while the stream runs, so that no half-written batch is taken.
        Partitions with new batches are rewritten, others stay. New files lie beside the old ones
        until one small commit file makes readers turn to them, so a run that is stopped at any
        point changes nothing, and a batch that the stream replays later is not read twice. Old
        files stay on disk, unread. Returns the rewritten partitions; none without new batches.
        """
        before = self._compacted(spark)
        batches = self._batch_sizes(spark, before["up_to"], up_to)
        if not batches:
            return []
        last = max(r[BATCH] for r in batches)
        sizes: dict = {}
        for r in batches:
            sizes[r[0]] = sizes.get(r[0], 0) + r["bytes"]
        names = {value: NULL_PARTITION if value is None else str(value) for value in sizes}
        earlier = {name: before["versions"][name] for name in names.values() if name in before["versions"]}
        rows = self._streamed(spark, before["up_to"]).where(F.col(BATCH) <= last).select(*self.schema.fieldNames())
        if earlier:
            rows = rows.unionByName(self._read_versions(spark, earlier))
            for value, name in names.items():
                sizes[value] += sum(self._file_sizes(spark, name, earlier[name])) if name in earlier else 0
        versions = self._write_version(rows, {v: b // target_bytes for v, b in sizes.items()}, names)
        # Large files compress better than small ones: where that left several small ones, write fewer.
        written = {value: self._file_sizes(spark, name, versions[name]) for value, name in names.items()}
        small = {v: sum(b) // target_bytes for v, b in written.items() if sum(x < target_bytes / 2 for x in b) > 1}
        if small:
            mended = {v: names[v] for v in small}
            versions |= self._write_version(self._read_versions(spark, {n: versions[n] for n in mended.values()}), small, mended)
        record = {"up_to": last, "versions": before["versions"] | versions}
        write_whole_file(spark, f"{self.path}/_compacted/_commits/{before['number'] + 1:020d}", json.dumps(record))
        return sorted(names.values())

    def _file_sizes(self, spark: SparkSession, name: str, version: str) -> list[int]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_compacted/{self.partition_by}={name}/version={version}")
        listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        return [f.getLen() for f in listed if f.getPath().getName().startswith("part-")]

    def _write_version(self, rows: DataFrame, files: dict, names: dict) -> dict[str, str]:
        """Write ``rows`` as a new version with ``files`` files per partition value (one at least), each by a task of its own."""
        spark, version = rows.sparkSession, uuid.uuid4().hex
        numbers = [max(1, int(n)) for n in files.values()]
        firsts = accumulate(numbers, initial=0)
        fields = [self.schema[self.partition_by], T.StructField("__files", T.LongType()), T.StructField("__first", T.LongType())]
        counts = spark.createDataFrame(list(zip(files, numbers, firsts)), T.StructType(fields))
        counts = F.broadcast(counts.withColumnRenamed(self.partition_by, "__value"))
        dealt = rows.join(counts, F.col(self.partition_by).eqNullSafe(F.col("__value")))
        slot = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.col("__files"))
        dealt = dealt.repartitionById(sum(numbers), (F.col("__first") + slot).cast("int"))
        final = dealt.select(*self.schema.fieldNames(), F.lit(version).alias("version"))
        final.write.mode("append").partitionBy(self.partition_by, "version").parquet(f"{self.path}/_compacted")
        return {names[value]: version for value in files}


class VersionedTable:
    """A keyed table maintained by upserts, merged on read.

    Each batch writes only its changed rows and a tombstone per deleted key under
    ``batch_id=N`` (replacing an earlier attempt of the same batch), so the work per batch
    follows the size of the change, not of the table. Reading keeps, per key, the row of the
    highest committed batch and drops keys that have only a tombstone there.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def _stored_schema(self) -> T.StructType:
        return T.StructType(
            self.schema.fields
            + [T.StructField("__key", T.StringType()), T.StructField("__deleted", T.BooleanType()), T.StructField(BATCH, T.LongType())]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows: per key, every row of its latest batch; none if that batch only deletes it.

        A key may hold several rows (all written by the same batch).
        """
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        entries = spark.read.schema(self._stored_schema()).parquet(self.path)
        latest = entries.groupBy("__key").agg(F.max(BATCH).alias(BATCH))
        current = entries.join(latest, ["__key", BATCH]).where(~F.col("__deleted"))
        return current.select(*self.schema.fieldNames())

    def upsert(self, changes: DataFrame, keys: list[str], batch_id: int, deleted: DataFrame | None = None) -> None:
        """Record batch ``batch_id``: ``changes`` replace their keys' rows, ``deleted`` keys
        not among the changes are removed.

        Every deleted key gets a tombstone, which readers pass over where the same batch has rows
        of that key. So the changes are computed once, not a second time to look for their keys.
        """
        key = F.to_json(F.struct(*[F.col(k) for k in keys]))
        rows = changes.select(*self.schema.fieldNames()).withColumns({"__key": key, "__deleted": F.lit(False)})
        if deleted is not None:
            tombstones = deleted.select(*keys).distinct().select(
                *[(F.col(f.name) if f.name in keys else F.lit(None).cast(f.dataType)).alias(f.name) for f in self.schema.fields],
                key.alias("__key"),
                F.lit(True).alias("__deleted"),
            )
            rows = rows.unionByName(tombstones)
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(BATCH).parquet(self.path)
