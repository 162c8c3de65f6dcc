"""Links between tables that nothing enforces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dangling(rows: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """The rows whose ``column`` is set, but to nothing in the one column of ``targets``."""
    known = targets.toDF("_target").distinct()
    return rows.filter(F.col(column).isNotNull()).join(known, F.col(column) == F.col("_target"), "left_anti")


def link_summary(rows: DataFrame, table: str, column: str, targets: DataFrame) -> DataFrame:
    """One row: how many records of ``table`` there are, lack the link, or point to something that doesn't exist.

    Rows are counted per value before they meet the targets, so a value that most rows share is one row there.
    """
    values = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    known = targets.toDF("_target").distinct()
    joined = values.join(known, F.col("_value") == F.col("_target"), "left")
    lost = F.col("_value").isNotNull() & F.col("_target").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))
    return joined.agg(
        total(F.lit(True)).alias("records"), total(F.col("_value").isNull()).alias("unset"), total(lost).alias("dangling"),
        F.count_if(lost).alias("missing_targets"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
