"""Jobs over uploaded files: sizes, row counts and cleaned copies without moving text more than needed."""

import re
import tempfile

from pyspark.sql import functions as F
from fieldpulse.operators.quality import FILE_COLUMNS
from fieldpulse.sources.landing import file_manifest


def uploads(spark, rows):
    """Rows of (obs_id, source_file, notes, target); every other cell is empty."""
    found = spark.createDataFrame(rows, "obs_id long, source_file string, notes string, target string")
    return found.withColumns({c: F.lit(None).cast("string") for c in FILE_COLUMNS if c not in found.columns})


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_file_sizes_count_copies_once_and_shuffle_no_text(spark):
    rows = [(1, "a.csv", "é", "1"), (1, "a.csv", "é", "1"), (2, "a.csv", "é", "1"), (3, "a.csv", None, ""), (4, "b.csv", None, None)]
    manifest = file_manifest(uploads(spark, rows), FILE_COLUMNS)
    assert {tuple(r) for r in manifest.select("source_file", "length", "original_rows").collect()} == {("a.csv", 6, 3), ("b.csv", 0, 1)}
    assert not re.search(r"keys=\[[^\]]*notes", plan(manifest))
