"""Work is shared among tasks by rows and by values written, not by bytes alone."""

import os
from collections import Counter

from pyspark.sql import functions as F

from fieldpulse.plans import reporting, streams
from fieldpulse.sources import writes


def landed(spark, folder, rows, programmes):
    obs = spark.range(rows).select(
        F.col("id").alias("obs_id"),
        (F.col("id") % programmes).alias("programme_id"),
        F.lit("a.csv").alias("source_file"),
        F.col("id").alias("row_no"),
        *[F.concat(F.lit(c), F.col("id")).alias(c) for c in ("indicator_code", "indicator_name", "sector")],
        *[F.lit("10").alias(c) for c in ("target", "achieved")],
        *[F.lit("x").alias(c) for c in ("reporting_period", "location", "notes", "data_source")],
        F.timestamp_seconds(F.col("id")).alias("uploaded_at"),
    )
    obs.write.parquet(f"{folder}/indicator_obs.parquet")


def part_numbers(folder):
    return Counter(f.split("-")[1] for _, _, files in os.walk(folder) for f in files if f.startswith("part-"))


def test_folders_of_programmes_are_written_by_many_tasks(spark, scratch_dir):
    landed(spark, scratch_dir, 200, 100)
    found = reporting.programme_report_content(spark, scratch_dir, f"{scratch_dir}/content")
    assert found.count() == 100 and dict(found.dtypes)["programme_id"] == "bigint"
    assert spark.read.parquet(f"{scratch_dir}/content").count() == 100
    assert len(part_numbers(f"{scratch_dir}/content")) > 4


def test_a_large_value_is_written_by_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(writes, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).select("id", F.when(F.col("id") < 990, 1).otherwise(2).alias("value"))
    assert writes.write_by_value(rows, f"{scratch_dir}/out", "value").count() == 1000
    assert spark.read.parquet(f"{scratch_dir}/out").groupBy("value").count().orderBy("value").collect() == [(1, 990), (2, 10)]
    assert len(part_numbers(f"{scratch_dir}/out/value=1")) > 2


def test_the_monitor_shares_one_large_file_among_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streams, "TASK_ROWS", 10)
    landed(spark, scratch_dir, 2000, 1)
    score = streams.quality_monitor_stream(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert [(r.source_file, r.rows_before, r.quality_score) for r in score] == [("a.csv", 2000, 1.0)]
    stored = spark.read.parquet(f"{scratch_dir}/out/file_rows").groupBy(F.input_file_name()).count()
    assert stored.agg(F.max("count")).first()[0] < 1000
