"""Exactly-once micro-batch output and stream sources over landed tables.

Each micro-batch writes its rows to ``<table>/batch_id=<n>/attempt=<uuid>`` and then
appends one row to ``<table>_commits``. Readers only see attempts listed there, so a
batch that failed half-way leaves nothing visible, and a batch that Spark replays
after a restart finds its commit and writes nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.sources.tables import table_path
from fieldpulse.sources.writes import read_if_exists


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """A landed table as a file stream (schema taken from the table itself).

    ``files_per_batch`` caps the files each micro-batch takes (all available by default).
    """
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        # A single-file table: stream its folder, filtered to that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    commits = read_if_exists(spark, f"{table}_commits")
    if commits is None:
        return False
    return commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_batch(
    spark: SparkSession, df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None
) -> bool:
    """Write one micro-batch's rows once; False when the batch was already committed."""
    if committed(spark, table, batch_id):
        return False
    attempt = uuid.uuid4().hex[:12]
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string").write.mode(
        "append"
    ).parquet(f"{table}_commits")
    return True


def read_committed(spark: SparkSession, table: str) -> DataFrame | None:
    """All committed rows, with ``batch_id``; None before the first commit."""
    commits = read_if_exists(spark, f"{table}_commits")
    if commits is None:
        return None
    rows = spark.read.parquet(table)
    keep = commits.select(F.col("batch_id").cast("bigint").alias("_b"), F.col("attempt").alias("_a"))
    joined = rows.join(
        keep, (rows["batch_id"].cast("bigint") == keep["_b"]) & (rows["attempt"] == keep["_a"]), "left_semi"
    )
    return joined.withColumn("batch_id", F.col("batch_id").cast("bigint")).drop("attempt")


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The row of each key from the newest batch that wrote it."""
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
