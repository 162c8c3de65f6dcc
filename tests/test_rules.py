"""Hand-worked cases for every threshold, rounding rule and edge decision."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fieldpulse.functions import values as v
from fieldpulse.operators import access as ac
from fieldpulse.operators import handles
from fieldpulse.operators import indicators as ind
from fieldpulse.operators import privacy as pv
from fieldpulse.operators import quality as q
from fieldpulse.streaming import ordered as od

OBS_SCHEMA = (
    "obs_id bigint, programme_id bigint, source_file string, row_no bigint, indicator_name string, "
    "sector string, target string, achieved string, reporting_period string, location string"
)

# (id, sector, target, achieved): every band edge, both roundings, zero and missing targets.
INDICATORS = [
    (1, "Health", "100", "120"),
    (2, "Health", "10000", "9996"),
    (3, "WASH", "100", "80"),
    (4, "WASH", "10000", "7996"),
    (5, "Food", "10000", "7994"),
    (6, "Food", "100", "50"),
    (7, "Shelter", "2000", "3"),
    (8, "Cash", "0", "10"),
    (9, None, "100", "-5"),
    (10, None, "100", "1,000"),
    (11, "Other", None, None),
]


@pytest.fixture()
def obs(spark):
    rows = [(i, 1, "f.csv", i, f"ind {i}", s, t, a, "2025-Q1", "North") for i, s, t, a in INDICATORS]
    # A re-delivered copy of row 1 (same obs_id, all columns equal) must count once.
    rows.append(rows[0])
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_row_percent_and_status(obs):
    got = {r["obs_id"]: (r["pct_achievement"], r["status"]) for r in ind.achievement(obs).collect()}
    assert got == {
        1: (120.0, "Met/Exceeded"),
        2: (100.0, "Met/Exceeded"),
        3: (80.0, "On Track"),
        4: (80.0, "On Track"),
        5: (79.9, "Off Track"),
        6: (50.0, "Off Track"),
        7: (0.1, "Off Track"),
        8: (0.0, "Off Track"),
        9: (-5.0, "Off Track"),
        10: (0.0, "Off Track"),
        11: (0.0, "Off Track"),
    }


def test_sector_roll_up(obs):
    got = {r["sector"]: (r["pct_achievement"], r["status"], r["indicators"]) for r in ind.sector_summary(obs).collect()}
    assert got == {
        "Health": (100.2, "Met/Exceeded", 2),
        "WASH": (80.0, "On Track", 2),
        "Food": (79.6, "Off Track", 2),
        "Shelter": (0.2, "Off Track", 1),
        "Cash": (None, "Met/Exceeded", 1),
        "Other": (None, "Off Track", 1),
    }


def test_overall_and_performers(obs):
    o = ind.overall_summary(obs).collect()[0]
    assert (o["total_indicators"], o["met"], o["on_track"], o["off_track"]) == (11, 2, 2, 7)
    assert (o["total_target"], o["total_achieved"], o["overall_pct"]) == (32500.0, 26244.0, 80.8)
    assert [r["obs_id"] for r in ind.top_performers(obs).orderBy("rank").collect()] == [1, 2, 3]
    assert [r["obs_id"] for r in ind.bottom_performers(obs).orderBy("rank").collect()] == [9, 8, 10]
    shares = {r["status"]: r["indicators"] for r in ind.status_distribution(obs).collect()}
    assert shares == {"Met/Exceeded": 2, "On Track": 2, "Off Track": 7}


def test_grouping_sets_equal_single_roll_ups(obs):
    sets = ind.grouping_sets_summary(obs)
    sector = {r["sector"]: r["pct_achievement"] for r in sets.filter("grouping = 'sector'").collect()}
    assert sector == {r["sector"]: r["pct_achievement"] for r in ind.sector_summary(obs).collect()}
    assert sets.filter("grouping = 'period'").count() == 1


def test_numeral_coercion(spark):
    cells = ["12", "  17\t", "1.2e+03", "-5", "+3", "5.", ".5", "1,000", "45%", "12d", "TBD", "-", "NaN", None, "١٢"]
    df = spark.createDataFrame([(c,) for c in cells], "x string")
    got = [r[0] for r in df.select(v.num("x")).collect()]
    assert got == [12.0, 17.0, 1200.0, -5.0, 3.0, 5.0, 0.5, 0, 0, 0, 0, 0, 0, 0, 0]


def test_exact_rounding_matches_python(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(-3000, 30000), rnd.randint(1, 20000)) for _ in range(4000)]
    pairs += [(3, 2000), (1, 8), (5, 16), (13, 16)]
    df = spark.createDataFrame(pairs, "a long, b long")
    x = F.col("a") / F.col("b")
    rows = df.select("a", "b", v.round_row(x * 100).alias("r1"), v.round_row3(x).alias("r3")).collect()
    for r in rows:
        assert r["r1"] == round(r["a"] / r["b"] * 100, 1), (r["a"], r["b"])
        assert r["r3"] == round(r["a"] / r["b"], 3), (r["a"], r["b"])


QUALITY_ROWS = [
    (1, "a", "Health", "10", "5"),
    (2, "a", "Health", "10", "5"),
    (3, " a ", "Health", "10", "5"),
    (4, "b", None, None, "-4"),
    (5, "c", "WASH", "40", None),
]


@pytest.fixture()
def upload(spark):
    rows = [(i, "f.csv", None, n, s, t, a, None, None, None, None) for i, n, s, t, a in QUALITY_ROWS]
    return spark.createDataFrame(
        rows,
        "obs_id bigint, source_file string, indicator_code string, indicator_name string, sector string, "
        "target string, achieved string, reporting_period string, location string, notes string, data_source string",
    )


def test_quality_scores(upload):
    stats = q.file_statistics(upload, columns=["indicator_name", "sector", "target", "achieved"])
    s = stats.collect()[0]
    assert (s["n"], s["m"], s["d"]) == (5, 3, 1)
    svc = q.service_score(stats).collect()[0]
    assert (svc["completeness"], svc["uniqueness"], svc["quality_score"], svc["quality_grade"]) == (0.85, 0.8, 0.825, "B")
    pen = q.penalty_score(stats).collect()[0]
    assert (round(pen["score"], 12), pen["grade"]) == (0.75, "C")
    miss = q.missing_score(stats).collect()[0]
    assert (miss["score"], miss["grade"], miss["failed_checks"]) == (1 - 3 / 21, "B", 1)
    basic = q.quality_summary(upload).collect()[0]
    assert (basic["score"], basic["status"]) == (95, "Fail")
    blended = q.blended_score(q.quality_summary(upload), q.service_score(stats)).collect()[0]
    assert (round(blended["score"], 12), blended["grade"]) == (0.875, "B+")


def test_column_name_flags_first_keyword_wins(spark):
    # Column names made up for the test.
    df = spark.createDataFrame([], "`Indicator Name` string, national_id string, population long, village string, Phone string, Amount double")
    got = {
        r["column_name"]: (r["matched_keyword"], r["risk_level"])
        for r in pv.pii_columns(pv.column_catalogue(spark, {"t": df})).collect()
    }
    assert got == {
        "Indicator Name": ("name", "Medium"),
        "national_id": ("id", "Low"),
        "population": ("lat", "High"),
        "village": ("age", "Medium"),
        "Phone": ("phone", "High"),
    }


def test_cell_values_whole_words(spark):
    # Invented survey notes for the test.
    df = spark.createDataFrame(
        [("Ann", "0700", "5", "has a Passport"), ("Bob", "0711", "6", "lives in the VILLAGE"), ("Cy", None, "7", "camp3 hh_id")],
        "Name string, Phone string, Amount string, Notes string",
    )
    got = {r["column_name"]: (r["matched_keyword"], r["risk_level"], r["matches"]) for r in pv.pii_values({"t": df}).collect()}
    assert got == {"Notes": ("value-match", "Medium", 3)}


def _events(spark, seconds, identifier="u"):
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(i + 1, identifier, start + timedelta(seconds=s)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "id bigint, identifier string, created_at timestamp")


def test_trailing_window_counts_all_attempts(spark):
    df = _events(spark, [0, 10, 20, 60, 65, 70])
    got = [r["within_limit"] for r in ac.trailing_attempts(df, 60, 2).orderBy("id").collect()]
    assert got == [True, True, False, False, False, False]


def test_sliding_admission_counts_admitted_only():
    ts = [s * 1_000_000 for s in (0, 10, 20, 60, 65, 70)]
    d, n = [False] * 6, [0] * 6
    od.sliding_admission(lambda k: 2, lambda k: 60_000_000)(None, ts, [None] * 6, d, n, 0)
    assert d == [True, True, False, True, False, True]


def test_halo_keeps_look_back_across_day_edges(spark):
    start = datetime(2025, 1, 1, 23, 59, 30, tzinfo=timezone.utc)
    rows = [(i + 1, "u", start + timedelta(seconds=s)) for i, s in enumerate((0, 10, 20, 40, 50))]
    df = spark.createDataFrame(rows, "id bigint, identifier string, created_at timestamp")
    got = [r["earlier_attempts"] for r in ac.trailing_attempts(df, 300, 10).orderBy("id").collect()]
    assert got == [0, 1, 2, 3, 4]


def test_handles_number_collisions(spark):
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    people = [(1, "Ann", "a@x.org"), (2, "ann", "b@x.org"), (3, "Ann2", "c@x.org"), (4, "  ", "Dee.K@x.org"), (5, "Ánn", "e@x.org")]
    df = spark.createDataFrame(
        [(i, n, e, start + timedelta(days=i)) for i, n, e in people], "id bigint, full_name string, email string, created_at timestamp"
    )
    got = {r["id"]: r["handle"] for r in handles.unique_handles(df).collect()}
    assert got == {1: "ann", 2: "ann2", 3: "ann22", 4: "dee.k", 5: "nn"}
