"""Landed Parquet tables.

A table set is a folder holding one ``<name>.parquet`` per table. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The monitoring tables a table set may hold.
MONITORING_TABLES = (
    "indicator_obs",
    "budget_lines",
    "expenditure",
    "three_w",
    "logframes",
    "logframe_entries",
    "app_users",
    "user_roles",
    "logins",
    "audit_logs",
    "survey_submissions",
    "catalog_packages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table of a table set."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work at least one partition per core.

    A scan yields one partition per file split; a small landed extract written as a
    single row group is then scanned, and its per-row regex or hashing work done, by one
    task. When the input has fewer partitions than the session's default parallelism it
    is spread round-robin first; a large table already has more partitions than cores
    and is left as it is, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def numbered(df: DataFrame, order, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total ``order`` without a single-partition window.

    Rows are range-partitioned on the order and sorted inside each partition, so
    ``monotonically_increasing_id`` (partition index in the high bits, row index in the
    low bits) rises in the global order. That layout is checkpointed (a job runs when
    this is called), so every later use sees the same ids. A row's position is its row index plus the row
    count of all earlier partitions; those counts form a table with one row per
    partition, so the join that adds them is small by construction. ``order`` must be
    total (end with a unique column) for positions to be unique.
    """
    from fieldpulse.session import shared_dir

    shared_dir(df.sparkSession)  # the checkpoint folder must be set before checkpoint()
    parts = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Range bounds come from a sample whose rows depend on input order, so the counting
    # and the numbering must read one materialisation: checkpoint it to the shared folder.
    placed = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = placed.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return joined.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_mid", "_offset")
