"""One CSV per uploaded file: complete, formatted as by Spark's CSV writer, and quick to create."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F
from fieldpulse.sources import csv_files


@pytest.mark.parametrize("options", [None, csv_files.EXACT_CELLS])
def test_files_equal_those_of_the_csv_writer(spark, monkeypatch, options):
    texts = [" a ", 'say "x", y', "", None, "two\nlines", "é ", "back\\slash", "\r\n", "#", "'"]
    rows = [(f"k{i % 3}" if i % 7 else None, f"n{i % 3}" if i % 7 else None, t, float(i)) for i, t in enumerate(texts * 3)]
    rows = spark.createDataFrame(rows, "file string, source_file string, notes string, target double").coalesce(1)
    out = tempfile.mkdtemp(prefix="csv-")
    csv_files.write_csv_per_file(rows, f"{out}/mounted", options=options)
    monkeypatch.setattr(csv_files, "_mounted", lambda spark, path: None)
    csv_files.write_csv_per_file(rows, f"{out}/store", options=options)

    def files(folder):
        found = glob.glob(f"{out}/{folder}/files/*/*.csv")
        # The order of a file's rows isn't fixed, that of its bytes' lines is compared sorted.
        return {f.split("/")[-2]: sorted(open(f, "rb").read().split(b"\n")) for f in found}, len(found)

    assert files("mounted") == files("store") and files("store")[1] == 4
    manifests = [sorted(map(str, spark.read.parquet(f"{out}/{k}/manifest").collect())) for k in ("mounted", "store")]
    assert manifests[0] == manifests[1]


def test_small_files_start_no_processes(spark):
    """Spark's writer leaves a checksum beside each file, and starts a process for each of both."""
    out = tempfile.mkdtemp(prefix="csv-")
    rows = spark.range(40).select(F.col("id").cast("string").alias("file"), F.col("id").cast("string").alias("source_file"), "id")
    csv_files.write_csv_per_file(rows, f"file://{out}/run")
    assert len(glob.glob(f"{out}/run/files/*/*")) == 40 and not glob.glob(f"{out}/run/files/*/.*.crc")
    assert spark.read.option("header", True).csv(f"{out}/run/files").count() == 40


def test_folders_are_listed_by_few_tasks(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    names = F.col("id").cast("string")
    csv_files.write_csv_per_file(spark.range(300).select(names.alias("file"), names.alias("source_file"), "id"), out)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        read = csv_files.read_csv_uploads(spark, f"{out}/files", header=["id"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert read.count() == 300
