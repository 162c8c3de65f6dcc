"""Column rules and table helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.session import new_run_dir

# Words are runs of anything but the six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the documents that no model learns from: CRC-32 of the id as text divides by ``folds``.

    A null id counts as an empty text.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation beyond the running
    stage) and gives the planner the table's real size, so it broadcasts only what is small.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
