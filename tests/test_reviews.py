"""Periods, progress, anomalies, burn rates, masked copies, consolidated imports and job logs on small rows."""

import hashlib
import hmac
import os
import random
import re
import tempfile
from statistics import quantiles

import pytest
from pyspark.sql import functions as F

from fieldpulse.functions.periods import calendar_quarter
from fieldpulse.operators.anomalies import indicator_anomalies
from fieldpulse.operators.logframe import logframe_progress
from fieldpulse.plans import ingest, screening
from fieldpulse.sources.landing import read_indicators

OBS = "obs_id long, programme_id long, indicator_name string, target string, achieved string, reporting_period string"


def test_quarters_of_periods(spark):
    found = {
        "2025-Q3": "2025-Q3", " q3 2025": "2025-Q3", "August 2025 ": "2025-Q3", "MAY  2024": "2024-Q2", "2025-Q5": None, "Q0 2025": None,
        "2025": None, "Aug 2025": None, "": None, "in August 2025": None, None: None, "december 2023": "2023-Q4",
    }
    df = spark.createDataFrame([(k,) for k in found], "period string").withColumn("quarter", calendar_quarter("period"))
    assert {r.period: r.quarter for r in df.collect()} == found


def test_progress_of_entries_that_share_an_indicator(spark):
    obs = spark.createDataFrame([(i, 1, n, "1", a, "") for i, (n, a) in enumerate([("Wells", "30"), (" wells ", "50"), ("WELLS", "n/a"), ("Pumps", "7"), (None, "9")])], OBS)
    obs = obs.union(obs)
    frames = spark.createDataFrame([(1, 1), (2, None)], "id long, programme_id long")
    entries = spark.createDataFrame(
        [(10, 1, "wells", 100.0), (11, 1, "Wells\t", 80.0), (12, 1, "Taps", 5.0), (13, 2, "Wells", 5.0), (14, 1, " ", 5.0), (15, 3, "Wells", 5.0), (16, 1, "pumps", 0.0), (17, 1, None, 1.0)],
        "id long, logframe_id long, indicator string, target double").withColumns({"level": F.lit("Output"), "baseline": F.lit(0.0)})
    found = {r.entry_id: (r.reports, r.total_achieved, r.pct_of_target, r.status) for r in logframe_progress(frames, entries, obs).collect()}
    assert found == {
        10: (3, 80.0, 80.0, "On Track"), 11: (3, 80.0, 100.0, "Met/Exceeded"), 12: (0, None, None, None), 13: (0, None, None, None),
        16: (1, 7.0, 0.0, "Off Track"),
    }


def test_anomalies_equal_brute_force_with_one_large_indicator(spark):
    rng = random.Random(8)
    rows = [(i, i % 7, rng.choice([" Wells", "wells", "WELLS "]) if i % 2 else f"other {i % 40}", "100", str(rng.choice([80, 85, 90, 95, 100, 20, 400]) if i % 5 else 90), "") for i in range(1500)]
    rows += [(2000, 1, "single", "10", "5", ""), (2001, 1, "wells", "0", "5", ""), (2002, 1, "N/A", "1", "900", ""), (2003, 1, "wells", "1", "many", "")]
    expected, groups = set(), {}
    for i, _, name, target, achieved, _ in rows[:1501]:
        groups.setdefault(name.strip().lower(), []).append((int(achieved) / int(target), i))
    for rates in (g for g in groups.values() if len(g) > 1):
        q1, _, q3 = quantiles([r for r, _ in rates], n=4, method="inclusive")
        expected |= {(i, "low" if r < q1 else "high") for r, i in rates if not q1 - 1.5 * (q3 - q1) <= r <= q3 + 1.5 * (q3 - q1)}
    found = {(r.obs_id, r.direction) for r in indicator_anomalies(spark.createDataFrame(rows + rows[:9], OBS)).collect()}
    assert found == expected and len(found) > 100


def test_masked_copies(spark, sf0001):
    out = tempfile.mkdtemp(prefix="shareable-") + "/run"
    changed = {(r.table_name, r.record_id): r for r in screening.personal_data_masking_run(spark, sf0001, out, secret="made up for the test").collect()}
    email = re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b", re.I)
    phone = re.compile(r"\b\+?[\d\s-]{10,15}\b")
    for table, record_id, column in (("indicator_obs", "obs_id", "notes"), ("audit_logs", "id", "details")):
        landed = spark.read.parquet(f"{sf0001}/{table}.parquet").distinct()
        copy = {r[record_id]: r.asDict() for r in spark.read.parquet(f"{out}/{table}").collect()}
        assert len(copy) == landed.count()
        for row in landed.collect():
            text, emails = email.subn("[email]", row[column] or "")
            text, phones = phone.subn("[phone]", text)
            assert copy[row[record_id]] == row.asDict() | {column: text if row[column] is not None else None}
            cell = changed.pop((table, row[record_id]), None)
            assert (cell.emails, cell.phones, cell.masked_text) == (emails, phones, text) if emails + phones else cell is None
    assert not changed
    names = {r.id: r.contact_name for r in spark.read.parquet(f"{sf0001}/three_w.parquet").collect()}
    shared = spark.read.parquet(f"{out}/three_w")
    assert not {"contact_email", "latitude", "longitude"} & set(shared.columns)
    code = lambda n: n if n is None else hmac.new(b"made up for the test", n.encode(), hashlib.sha256).hexdigest()
    assert {r.id: r.contact_name for r in shared.collect()} == {i: code(n) for i, n in names.items()}


def test_imports_add_no_row_twice_and_keep_the_last_fetched(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="imports-")
    pages = spark.read.parquet(f"{sf0001}/survey_submissions.parquet").withColumn("_half", F.xxhash64("form_uid", "page_no") % 2 == 0)
    again = pages.filter("_half").withColumns({"fetched_at": F.expr("fetched_at + interval 1 day"), "form_uid": F.lit("sent again")})
    parts = {"old": pages, "new": again}
    for name, part in parts.items():
        os.mkdir(f"{folder}/{name}")
        part.drop("_half").write.parquet(f"{folder}/{name}/survey_submissions.parquet")
    stored = {}
    for order in (["old", "new", "old"], ["new", "old"]):
        table = f"{folder}/{'-'.join(order)}"
        for name in order:
            ingest.survey_submission_ingest(spark, f"{folder}/{name}", table)
        stored[order[0]] = sorted(map(str, read_indicators(spark, table).collect()))
    assert stored["old"] == stored["new"] and any("sent again" in r for r in stored["old"])
    table = f"{folder}/all"
    ingest.catalogue_resource_ingest(spark, sf0001, table)
    first = ingest.indicator_consolidation_run(spark, sf0001, table, f"{folder}/quarantine")
    keys = first.select("record_key").distinct().count()
    assert keys == first.count() == ingest.indicator_consolidation_run(spark, sf0001, table, f"{folder}/quarantine").count() == spark.read.parquet(table).count()
