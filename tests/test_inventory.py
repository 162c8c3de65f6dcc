"""Small built inputs for the landing, form, erasure and screening helpers."""

import tempfile

from pyspark.sql import Row
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from fieldpulse.operators import access as ac
from fieldpulse.operators import indicators as ind
from fieldpulse.operators import logframe as lf
from fieldpulse.operators import privacy as pv
from fieldpulse.sources import landing, survey, writes


def test_forms_and_questions(spark):
    assets = spark.createDataFrame(
        [Row(results=[
            Row(uid="a1", name="Household", asset_type="survey", deployment__submission_count=None, date_modified="2025-01-02"),
            Row(uid="a2", name="Block", asset_type="block", deployment__submission_count=3, date_modified=None),
            Row(uid="a3", name="Clinic", asset_type="survey", deployment__submission_count=7, date_modified=None),
        ])]
    )
    forms = {r["uid"]: (r["submission_count"], r["date_modified"]) for r in survey.forms_from_assets(assets).collect()}
    assert forms == {"a1": (0, "2025-01-02"), "a3": (7, "")}
    form = spark.createDataFrame(
        [Row(uid="a1", content=Row(survey=[
            Row(name="g", type="begin_group", label=["Group"]),
            Row(name="q1", type="integer", label=["How many?", "Combien ?"]),
            Row(name="n", type="note", label=["Read this"]),
            Row(name="q2", type=None, label=None),
            Row(name="g", type="end_group", label=None),
        ]))]
    )
    qs = [(r["name"], r["label"], r["type"]) for r in survey.questions_from_form(form).orderBy("position").collect()]
    assert qs == [("q1", "How many?", "integer"), ("q2", None, None)]


def test_conform_fills_defaults_and_appends_new_keys(spark):
    schema = StructType([
        StructField("id", LongType()),
        StructField("programme_name", StringType()),
        StructField("currency", StringType()),
        StructField("total_budget", DecimalType(18, 2)),
    ])
    path = tempfile.mkdtemp(prefix="records-") + "/lines"
    first = spark.createDataFrame([(1, "P", "12.50"), (2, "Q", "n/a")], "id long, programme_name string, total_budget string")
    writes.append_records(spark, first, path, schema, key="id", defaults={"currency": "USD", "total_budget": 0})
    again = spark.createDataFrame([(2, "Q"), (3, "R")], "id long, programme_name string")
    writes.append_records(spark, again, path, schema, key="id", defaults={"currency": "USD", "total_budget": 0})
    got = {r["id"]: (r["currency"], float(r["total_budget"])) for r in spark.read.parquet(path).collect()}
    assert got == {1: ("USD", 12.5), 2: ("USD", 0.0), 3: ("USD", 0.0)}


def test_folder_manifest_and_screening(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, size in (("a.csv", 10), ("b.txt", 5), ("big.xlsx", 2_000_000)):
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(b"x" * size)
    screened = landing.screen_files(landing.folder_manifest(spark, folder), limit_mib=1)
    got = {r["safe_name"]: r["reject_reason"] for r in screened.collect()}
    assert got == {"a.csv": None, "b.txt": "bad_extension", "big.xlsx": "too_large"}


def test_safe_names(spark):
    # File names made up for the test, including traversal attempts and a NUL byte.
    names = ["../../etc/passwd.csv", "uploads/x/..\\evil name.xlsx", "a\x00b.csv", "dir/", "ok-file_1.XLS", ""]
    df = spark.createDataFrame([(n, 1) for n in names], "source_file string, length long")
    got = [(r["safe_name"], r["extension"], r["reject_reason"]) for r in landing.screen_files(df).collect()]
    assert got == [
        ("etc_passwd.csv", "csv", None),
        ("uploads_x_evil_name.xlsx", "xlsx", None),
        ("ab.csv", "csv", None),
        ("dir_", "", "bad_extension"),
        ("ok-file_1.XLS", "xls", None),
        ("unknown_file", "", "bad_extension"),
    ]


def test_invitation_status(spark):
    rows = [(1, True, "2020-01-01 00:00:00"), (2, False, "2020-01-01 00:00:00"), (3, False, "not a date"), (4, None, "2030-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "id long, used boolean, expires_at string")
    got = {r["id"]: r["status"] for r in ac.invitation_status(df).collect()}
    assert got == {1: "Used", 2: "Expired", 3: "Active", 4: "Active"}


def test_framework_cascade_keeps_other_frameworks(spark):
    frames = spark.createDataFrame([(1,), (2,)], "id long")
    entries = spark.createDataFrame([(10, 1, None), (11, 2, None), (12, 2, 11), (13, None, None)], "id long, logframe_id long, parent_id long")
    kept_frames, kept_entries = lf.erase_logframes(frames, entries, spark.createDataFrame([(2,)], "id long"))
    assert [r["id"] for r in kept_frames.collect()] == [1]
    assert sorted(r["id"] for r in kept_entries.collect()) == [10, 13]


def test_highest_risk_match(spark):
    df = spark.createDataFrame([], "national_id string, population long, beneficiary_name string")
    cat = pv.column_catalogue(spark, {"t": df})
    got = {r["column_name"]: (r["matched_keyword"], r["risk_level"]) for r in pv.pii_columns(cat, match="highest_risk").collect()}
    assert got == {"national_id": ("national_id", "High"), "population": ("lat", "High"), "beneficiary_name": ("name", "Medium")}


def test_null_key_group_is_optional(spark):
    rows = [(1, 1, "x", None, "10", "5", "Q1", "L"), (2, 1, "y", "NA", "10", "15", "Q1", "L"), (3, 1, "z", "Health", "10", "10", "Q1", "L")]
    obs = spark.createDataFrame(
        rows, "obs_id long, programme_id long, indicator_name string, sector string, target string, achieved string, reporting_period string, location string"
    )
    kept = {r["sector"]: r["total_achieved"] for r in ind.sector_summary(obs, keep_null_keys=True).collect()}
    assert kept == {None: 20.0, "Health": 10.0}
    assert ind.sector_summary(obs).count() == 1
