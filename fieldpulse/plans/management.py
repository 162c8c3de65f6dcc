"""Budget, 3W presence and results-framework jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.functions.rules import ROLE_NAMES
from fieldpulse.operators import budget as bud
from fieldpulse.operators import integrity
from fieldpulse.operators import logframe as lf
from fieldpulse.operators import presence as pres
from fieldpulse.operators import validation as val
from fieldpulse.operators.access import sessions_from_logins
from fieldpulse.session import new_run_dir
from fieldpulse.sources.tables import read_table
from fieldpulse.sources.writes import append_new, append_records


def _budget(spark, tables_dir):
    return read_table(spark, tables_dir, "budget_lines"), read_table(spark, tables_dir, "expenditure")


def budget_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.budget_tracking(*_budget(spark, tables_dir))


def expenditure_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.expenditure_by_period(*_budget(spark, tables_dir))


def budget_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.budget_by_category(bud.budget_tracking(*_budget(spark, tables_dir)))


def budget_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.budget_kpis(bud.budget_tracking(*_budget(spark, tables_dir)))


def budget_quarter_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.budget_quarter_plan(*_budget(spark, tables_dir))


def budget_burn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.budget_burn_rate(*_budget(spark, tables_dir))


def programme_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.programme_list(read_table(spark, tables_dir, "budget_lines"))


def budget_tracking_run(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track every budget line and write the category, KPI and period tables.

    The per-line table is written first and the roll-ups read it back, so the payment
    aggregate and join run once.
    """
    out = output_dir or new_run_dir(spark, "budget-tracking")
    lines, payments = _budget(spark, tables_dir)
    bud.budget_tracking(lines, payments).write.mode("errorifexists").parquet(f"{out}/lines")
    tracked = spark.read.parquet(f"{out}/lines")
    bud.budget_by_category(tracked).write.mode("errorifexists").parquet(f"{out}/budget_by_category")
    bud.budget_kpis(tracked).write.mode("errorifexists").parquet(f"{out}/budget_kpis")
    bud.expenditure_by_period(lines, payments).write.mode("errorifexists").parquet(
        f"{out}/expenditure_by_period"
    )
    return tracked


def _three_w(spark, tables_dir):
    return read_table(spark, tables_dir, "three_w")


def presence_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pres.presence_by_place(_three_w(spark, tables_dir))


def sector_presence(spark: SparkSession, tables_dir: str, reporting_period: str | None = None) -> DataFrame:
    return pres.sector_presence(_three_w(spark, tables_dir), reporting_period)


def approx_sector_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pres.approx_sector_presence(_three_w(spark, tables_dir))


def organisation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pres.organisation_summary(_three_w(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pres.coverage_gaps(_three_w(spark, tables_dir))


def presence_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pres.presence_kpis(_three_w(spark, tables_dir))


def reporting_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pres.reporting_periods(_three_w(spark, tables_dir))


def presence_3w_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Presence per place with its coverage label, plus the sector, organisation,
    headline and gap tables, all written under one run folder."""
    out = output_dir or new_run_dir(spark, "presence-3w")
    three_w = _three_w(spark, tables_dir)
    pres.presence_by_place(three_w).write.mode("errorifexists").parquet(f"{out}/presence_by_place")
    for name, df in {
        "sector_presence": pres.sector_presence(three_w),
        "organisation_summary": pres.organisation_summary(three_w),
        "presence_kpis": pres.presence_kpis(three_w),
        "coverage_gaps": pres.coverage_gaps(three_w),
    }.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/presence_by_place")


def presence_bulk_import(
    spark: SparkSession,
    tables_dir: str,
    presence_table: str | None = None,
    rejected_dir: str | None = None,
) -> DataFrame:
    """Import submitted 3W rows: append accepted rows (new ids only) to the presence
    table, write rejected rows with their missing fields, return the accepted rows.

    The accepted count is the row count of the returned table.
    """
    run = new_run_dir(spark, "presence-import")
    target = presence_table or f"{run}/presence"
    accepted, rejected = pres.split_import(_three_w(spark, tables_dir))
    append_new(spark, accepted, target, key="id")
    rejected.write.mode("errorifexists").parquet(rejected_dir or f"{run}/rejected")
    return spark.read.parquet(target).join(accepted.select("id"), "id", "left_semi").select(
        *pres.IMPORT_COLUMNS
    )


def logframe_progress_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, t) for t in ("logframes", "logframe_entries", "indicator_obs"))
    return lf.logframe_progress(*tables)


def logframe_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one export per framework (partitioned by logframe_id) and return it."""
    out = output_dir or new_run_dir(spark, "logframe-export")
    export = lf.logframe_export(
        read_table(spark, tables_dir, "logframes"), read_table(spark, tables_dir, "logframe_entries")
    )
    export.write.mode("errorifexists").partitionBy("logframe_id").parquet(out)
    written = spark.read.parquet(out)
    return written.select(
        F.col("logframe_id").cast("bigint").alias("logframe_id"), *[c for c in export.columns if c != "logframe_id"]
    )


def logframe_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lf.logframe_hierarchy(read_table(spark, tables_dir, "logframe_entries"))


def ordered_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lf.ordered_listing(read_table(spark, tables_dir, "logframes"))


def scoped_records(
    spark: SparkSession,
    tables_dir: str,
    programme_id: int | None = 7,
    programme_name: str | None = "Resilient Livelihoods Programme 7",
    reporting_period: str | None = None,
) -> DataFrame:
    """Equality-filtered scans (pushed into the Parquet scan) naming table and record id.

    Indicator rows of one programme (re-delivered copies stay repeated), budget lines of
    one programme name, and 3W rows of one period. An empty filter gives every row.
    """
    obs, lines = (read_table(spark, tables_dir, t) for t in ("indicator_obs", "budget_lines"))
    if programme_id is not None:
        obs = obs.filter(F.col("programme_id") == programme_id)
    if programme_name:
        lines = lines.filter(F.col("programme_name") == programme_name)
    three_w = pres.in_period(_three_w(spark, tables_dir), reporting_period)
    return (
        obs.select(F.lit("indicator_obs").alias("table_name"), F.col("obs_id").alias("record_id"))
        .unionByName(lines.select(F.lit("budget_lines").alias("table_name"), F.col("id").alias("record_id")))
        .unionByName(three_w.select(F.lit("three_w").alias("table_name"), F.col("id").alias("record_id")))
    )


def record_validation_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split stored records into accepted and rejected tables; return the rejections."""
    out = output_dir or new_run_dir(spark, "validation")
    rejected_all = None
    for name in val.RULES:
        accepted, rejected = val.split_records(name, read_table(spark, tables_dir, name))
        accepted.write.mode("errorifexists").parquet(f"{out}/accepted/{name}")
        rejected.write.mode("errorifexists").parquet(f"{out}/rejected/{name}")
        part = val.rejected_summary(name, spark.read.parquet(f"{out}/rejected/{name}"))
        rejected_all = part if rejected_all is None else rejected_all.unionByName(part)
    return rejected_all


# What a record of each kind must have, and what fills its empty columns.
REQUIRED = {"three_w": ("organisation", "sector", "activity")}
DEFAULTS = {
    "three_w": {"beneficiaries_targeted": 0, "beneficiaries_reached": 0},
    "logframe_entries": {
        "indicator": "", "means_of_verification": "", "assumptions": "", "target": 0, "baseline": 0,
        "responsible_party": "", "timeline": "",
    },
}


def record_load_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load landed records into one typed table per kind, filling defaults; name what was filled.

    Records that lack a required column are set aside with the columns they lack. A record whose id
    is stored already is not added again, so a run can be repeated over the same ``output_dir``.
    Texts of ``documents`` are loaded as reports without a programme.
    """
    out = output_dir or new_run_dir(spark, "record-load")
    batches = {t: read_table(spark, tables_dir, t) for t in ("budget_lines", "expenditure", "three_w", "logframes", "logframe_entries")}
    batches["reports"] = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("id"), F.lit(None).cast("bigint").alias("programme_id"), F.col("text").alias("narrative")
    )
    loaded = None
    for name, rows in batches.items():
        defaults = DEFAULTS.get(name, {})
        names = lambda columns: F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]).cast("array<string>"), lambda c: c.isNotNull()
        )
        missing = names(REQUIRED.get(name, ()))
        complete = rows.where(F.size(missing) == 0)
        append_records(spark, complete, f"{out}/{name}", rows.schema, "id", defaults)
        if name in REQUIRED:
            aside = rows.withColumn("missing_columns", missing).where(F.size("missing_columns") > 0)
            append_new(spark, aside, f"{out}/set_aside/{name}", "id")
        part = complete.select(F.lit(name).alias("table_name"), F.col("id").alias("record_id"), names(defaults).alias("defaulted"))
        loaded = part if loaded is None else loaded.unionByName(part)
    return loaded


def reference_integrity_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every link between the tables; records that point to nothing are written whole, in a folder per link."""
    out = output_dir or new_run_dir(spark, "reference-integrity")
    table = lambda name: read_table(spark, tables_dir, name)
    logins, accounts = table("logins").distinct(), table("app_users").select("id")
    links = [
        (table("expenditure"), "expenditure", "budget_line_id", table("budget_lines").select("id")),
        (table("logframe_entries"), "logframe_entries", "logframe_id", table("logframes").select("id")),
        (table("logframe_entries"), "logframe_entries", "parent_id", table("logframe_entries").select("id")),
        (table("user_roles"), "user_roles", "user_id", accounts),
        (table("user_roles"), "user_roles", "assigned_by", accounts),
        (table("user_roles"), "user_roles", "role_id", spark.createDataFrame([(r,) for r in ROLE_NAMES], "id bigint")),
        (logins, "logins", "user_id", accounts),
        (table("audit_logs"), "audit_logs", "user_id", accounts),
        (table("audit_logs"), "audit_logs", "session_id", sessions_from_logins(logins).select("session_id")),
        (table("budget_lines"), "budget_lines", "programme_name", table("logframes").select("programme_name")),
    ]
    for rows, name, column, targets in links:
        integrity.dangling(rows, column, targets).write.mode("errorifexists").parquet(f"{out}/dangling/{name}.{column}")
        integrity.link_summary(rows, name, column, targets).write.mode("append").parquet(f"{out}/links")
    return spark.read.parquet(f"{out}/links")
