"""trackline: Spark jobs for GPS and sensor telemetry recorded along known routes.

The package loads raw telemetry, rider sheets and route files into a typed Parquet lake,
builds route lines and great-circle lengths, finds when each track passed the start and
finish of its route, summarises the timed window in between, and tracks data quality and
drift between stored versions of the result metrics.

Layout:

* ``functions``  - Column expressions (keys, text typing, haversine geometry, partition keys).
* ``operators``  - DataFrame building blocks that stay skew-safe at scale (checked broadcast
  joins, bucketed row positions, nearest-sample aggregates, bucketed sequential pairs).
* ``sources``    - Readers and writers: raw tables, CSV exports, JDBC, the Parquet lake.
* ``plans``      - The models and analyses, as functions from DataFrames to a DataFrame.
* ``streaming``  - Structured Streaming versions of the ingest and the gate/result models.
* ``models``     - Spark ML jobs (heart-rate imputation, finish-time prediction).
* ``jobs``       - Ready-to-run jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
