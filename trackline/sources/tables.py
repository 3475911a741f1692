"""Read the raw input tables delivered as Parquet, always with their declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trackline.contracts import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table (race, riders, stages_info, stage_routes, result_snapshots, route_snapshots)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).race``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder; none when it does not exist."""
    if not path_exists(spark, folder):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return sorted(f.getPath().getName() for f in hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that a glob pattern matches."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [f.getPath().toString() for f in found or []]


def write_whole_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file so that readers see all of it or nothing; raises when the name is taken."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    final, partial = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}.partial")
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(final):
        raise FileExistsError(path)
    out = files.create(partial, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(partial, final):
        raise FileExistsError(path)
