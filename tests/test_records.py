"""Quarterly budgets, framework chains and typed loads, on small rows and the landed tables."""

import os

from pyspark.sql import functions as F
from fieldpulse.operators.logframe import logframe_hierarchy
from fieldpulse.plans import management


def test_quarters_add_up_to_all_that_a_line_has_spent(spark, sf0001):
    quarters = management.budget_quarter_plan(spark, sf0001).groupBy("id").agg(F.sum("spent").cast("decimal(18,2)").alias("spent"))
    tracked = management.budget_tracking(spark, sf0001).select("id", "spent")
    assert quarters.exceptAll(tracked).count() == 0 and tracked.exceptAll(quarters).count() == 0


def test_chains_of_entries(spark):
    # A chain of 11, a circle of 3 with an entry hanging on it, an entry that is its own parent, a lost parent.
    parents = {i: i - 1 if i > 1 else None for i in range(1, 12)} | {20: 22, 21: 20, 22: 21, 23: 20, 30: 30, 40: 99}
    entries = spark.createDataFrame(
        [(i, 1, "Output", None, p) for i, p in parents.items()],
        "id bigint, logframe_id bigint, level string, description string, parent_id bigint",
    )
    found = {r.entry_id: (r.root_id, r.depth, r.path) for r in logframe_hierarchy(entries).collect()}
    assert len(found) == len(parents)
    assert all(found[i] == (1, i - 1, list(range(1, i + 1))) for i in range(1, 12))
    assert all(found[i] == (None, None, None) for i in (20, 21, 22, 23, 30))
    assert found[40] == (40, 0, [40])


def test_a_second_load_adds_nothing(spark, sf0001, scratch_dir):
    counts = []
    for _ in range(2):
        management.record_load_run(spark, sf0001, scratch_dir)
        names = sorted(n for n in os.listdir(scratch_dir) if n != "set_aside")
        counts.append({n: spark.read.parquet(f"{scratch_dir}/{n}").count() for n in names})
        counts[-1]["set aside"] = spark.read.parquet(f"{scratch_dir}/set_aside/three_w").count()
    assert counts[0] == counts[1] and len(counts[0]) == 7
    assert spark.read.parquet(f"{scratch_dir}/three_w").where("beneficiaries_reached is null").count() == 0
