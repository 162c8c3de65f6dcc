"""Idempotent appends to landed tables.

A rerun over the same input, or a rerun after a stopped job, must not add a key twice.
Spark's file commit protocol publishes a job's files only when the job commits, so a
stopped append leaves nothing behind; an anti-join against the keys already in the
table then makes the append itself repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldpulse.session import new_run_dir

# Rows of one partition value that a single task writes.
ROWS_PER_TASK = 1_000_000


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Rows computed once, written as a plain table to the shared folder and read back."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dealt(rows: DataFrame, *columns) -> DataFrame:
    """Rows with equal ``columns`` in one partition, over enough partitions to keep every core busy.

    Creating a folder with its file takes longer than writing a few rows to it. Adaptive
    execution sizes partitions by bytes and would leave thousands of small files to one task;
    it keeps a given number of partitions.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *columns)


def write_by_value(rows: DataFrame, path: str, column: str) -> DataFrame:
    """Write rows to a new table with one folder per value of ``column``; return them from a plain copy.

    A value is written by one task, or by several when it has more than ``ROWS_PER_TASK`` rows.
    Whoever reads all values is quicker with the copy, which has few files.
    """
    plain = staged(rows, "rows")
    large = plain.groupBy(column).count().filter(F.col("count") > ROWS_PER_TASK)
    # Short by construction: one row for every million rows at most.
    tasks = large.select(column, F.ceil(F.col("count") / ROWS_PER_TASK).alias("_tasks"))
    share = F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("_tasks")), F.lit(0))
    placed = dealt(plain.join(F.broadcast(tasks), column, "left").withColumn("_share", share), column, "_share")
    placed.select(*rows.columns).write.mode("errorifexists").partitionBy(column).parquet(path)
    return plain


def append_new(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: str | Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows whose key is not yet in the table at ``path``.

    The existing table is read for its key columns only. Partitioned writes go through
    a ``rebalance`` hint, so adaptive execution splits a hot partition value over
    several tasks instead of writing it from one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    existing = read_if_exists(spark, path)
    new_rows = rows
    if existing is not None:
        new_rows = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    _append(new_rows, path, partition_by)


def _append(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer_input = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = writer_input.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_revisions(
    spark: SparkSession, rows: DataFrame, path: str, key: str, revision: str, partition_by: Sequence[str] = ()
) -> None:
    """Append the rows whose key isn't in the table yet, or only in earlier revisions.

    ``revision`` is a column that grows with every new form of a record, null for records that
    never change. ``rows`` has one row per key. The table is read for its keys and revisions only.
    """
    stored = read_if_exists(spark, path)
    if stored is not None:
        latest = stored.select(key, F.col(revision).alias("_stored")).groupBy(key).agg(F.max("_stored").alias("_stored"))
        known = latest.withColumn("_known", F.lit(True))
        rows = rows.join(known, key, "left").filter(F.col("_known").isNull() | (F.col(revision) > F.col("_stored")))
        rows = rows.drop("_known", "_stored")
    _append(rows, path, partition_by)


def latest_revisions(stored: DataFrame, key: str, revision: str) -> DataFrame:
    """One row per key: of a record with revisions the latest. Records without any aren't shuffled."""
    newest = Window.partitionBy(key).orderBy(F.col(revision).desc())
    revised = stored.filter(F.col(revision).isNotNull()).withColumn("_age", F.row_number().over(newest))
    return stored.filter(F.col(revision).isNull()).unionByName(revised.filter("_age = 1").drop("_age"))


def conform(rows: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Rows in the column order and types of ``schema``.

    Columns the rows lack, and nulls in columns with a default, take the default (null
    without one); values are cast with ``try_cast``, so an unreadable value becomes null
    instead of failing the batch.
    """
    defaults = defaults or {}
    present = set(rows.columns)
    cols = []
    for field in schema.fields:
        value = F.col(f"`{field.name}`").try_cast(field.dataType) if field.name in present else F.lit(None).cast(field.dataType)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]).cast(field.dataType))
        cols.append(value.alias(field.name))
    return rows.select(*cols)


def append_records(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: StructType,
    key: str | Sequence[str],
    defaults: dict | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Typed insert: conform the rows to the table's schema with its defaults and append
    the keys that are not yet stored."""
    append_new(spark, conform(rows, schema, defaults), path, key, partition_by)
