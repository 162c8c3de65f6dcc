"""Compliance, overlapping reports, presence over time, response gaps, households, links and the audit gate on small rows."""

import tempfile
from datetime import datetime, timezone

import pytest

from fieldpulse.operators import integrity, textscan
from fieldpulse.operators.reporting import report_briefs
from fieldpulse.operators.response import presence_change, response_gaps
from fieldpulse.plans import ingest, management


def test_organisations_arrive_stay_leave_and_return(spark):
    periods = [("A", "2024-Q4"), ("A", "January 2025"), ("A", "2025-Q4"), ("B", "2025-Q1"), ("B", "q1 2025"), (None, "2026-Q4"), ("C", "soon")]
    three_w = spark.createDataFrame([(o, "Aden", "x" if i % 2 else None, i, p) for i, (o, p) in enumerate(periods)],
                                    "organisation string, admin1 string, activity string, beneficiaries_reached long, reporting_period string")
    found = sorted((r.organisation, r.quarter, r.change, r.activities, r.people_reached) for r in presence_change(three_w).collect())
    assert found == [
        ("A", "2024-Q4", "arrived", 0, 0), ("A", "2025-Q1", "stayed", 1, 1), ("A", "2025-Q2", "left", 0, 0), ("A", "2025-Q4", "returned", 0, 2),
        ("B", "2025-Q1", "arrived", 1, 7), ("B", "2025-Q2", "left", 0, 0),
    ]


def test_gaps_in_the_response(spark):
    obs = spark.createDataFrame(
        [(1, "Aden", "WASH", "100", "10"), (2, " aden", "wash ", "100", "30"), (3, "Taiz", "Health", "10", "10"), (4, "Taiz", "N/A", "10", "1"), (5, " ", "Health", "1", "0"), (6, "NAN", "Food", "10", "1")],
        "obs_id long, location string, sector string, target string, achieved string")
    three_w = spark.createDataFrame([("Aden", "Wash", "A", "x", 5), ("Aden", "WASH", "A", None, None), ("Ibb", "Food", "B", "y", -1), (None, "Food", "B", "y", 1)],
                                    "admin1 string, sector string, organisation string, activity string, beneficiaries_reached long")
    found = {(r.place, r.sector): tuple(r)[2:] for r in response_gaps(obs, three_w).collect()}
    assert found == {
        ("aden", "wash"): (200.0, 40.0, 20.0, "Off Track", 1, 1, 5, True), ("taiz", "health"): (10.0, 10.0, 100.0, "Met/Exceeded", 0, 0, 0, False),
        ("nan", "food"): (10.0, 1.0, 10.0, "Off Track", 0, 0, 0, True), ("ibb", "food"): (None, None, None, None, 1, 1, -1, False),
    }


def test_households_count_every_person_once(spark, sf0001):
    table = tempfile.mkdtemp(prefix="people-") + "/people"
    groups = ingest.household_survey_run(spark, sf0001, table).collect()
    stored = spark.read.parquet(table).count()
    ingest.household_survey_run(spark, sf0001, table)
    assert stored == spark.read.parquet(table).count() == sum(r.people for r in groups) > 0
    assert {r.sex for r in groups} <= {"female", "male", "unknown"} and {r.age_group for r in groups} <= {"0-4", "5-17", "18-59", "60+", "unknown"}


def test_links_that_lead_nowhere(spark, sf0001):
    rows = spark.createDataFrame([(1,), (1,), (2,), (9,), (9,), (8,), (None,)], "a long")
    targets = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    assert tuple(integrity.link_summary(rows, "t", "a", targets).first()) == ("t", "a", 7, 1, 3, 2)
    assert tuple(integrity.link_summary(rows.limit(0), "t", "a", targets).first()) == ("t", "a", 0, 0, 0, 0)
    out = tempfile.mkdtemp(prefix="links-") + "/run"
    found = management.reference_integrity_run(spark, sf0001, out).collect()
    assert len(found) == 10
    for r in found:
        assert spark.read.parquet(f"{out}/dangling/{r.table_name}.{r.column_name}").count() == r.dangling <= r.records - r.unset


@pytest.mark.parametrize("found, score, expected", [
    ({"critical": 1, "high": 9}, 9, ("Go for production", "No-Go")), ({"high": 6}, 8, ("Go for production", "Conditional Go")),
    ({"high": 5, "medium": 2, "info": 3}, 7, ("Proceed with caution", "Go")), ({"info": 1}, 6, ("Proceed with caution", "No-Go")),
    ({}, 4, ("Needs improvement", "No-Go")), ({}, 3, ("Do not deploy", "No-Go")),
])
def test_every_branch_of_the_gate(spark, found, score, expected):
    findings = spark.createDataFrame([(s,) for s, n in found.items() for _ in range(n)], "severity string")
    row = textscan.findings_summary(findings, spark.createDataFrame([(score,)], "score int")).first()
    assert (row.verdict, row.gate) == expected
    assert {s: row[s] for s in ("critical", "high", "medium", "info")} == {"critical": 0, "high": 0, "medium": 0, "info": 0} | found


def test_all_findings_come_from_one_pass(spark):
    # Texts with secrets and risky code are made up for the test.
    texts = spark.createDataFrame(
        [("d", 1, 'API_KEY = "x" and mail a@b.org', None), ("d", 1, "a@b.org", None), ("d", 2, None, None), ("d", 3, "nothing", None)],
        "source_table string, doc_id long, text string, source string")
    found = textscan.security_findings(texts)
    both = textscan.sensitive_text(texts).count() + textscan.secret_scan(texts).count() + textscan.risky_patterns(texts).count()
    assert sorted((r.doc_id, r.family, r.rule, r.severity) for r in found.collect()) == [
        (1, "secret", "api_key", "critical"), (1, "sensitive", "api_key", "info"), (1, "sensitive", "email", "info")]
    assert both == 3
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_briefs_take_name_and_donor_from_one_framework(spark, sf0001):
    obs = spark.read.parquet(f"{sf0001}/indicator_obs.parquet")
    frames = spark.createDataFrame([(7, "Water", "Zeta Fund"), (7, "Wells", "Alpha Fund"), (7, None, "Aid"), (8, None, "Aid")], "programme_id long, programme_name string, donor string")
    found = {r.programme_id: r.text for r in report_briefs(obs, frames).filter("section = 'programme'").collect()}
    assert found == {7: "Water, Zeta Fund", 8: "Aid"}
