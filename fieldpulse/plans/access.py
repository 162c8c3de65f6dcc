"""Account, role, session and access-event jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.operators import access as ac
from fieldpulse.operators import incidents as inc
from fieldpulse.session import new_run_dir
from fieldpulse.sources.tables import read_table

AS_OF = "2026-07-01 00:00:00"


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def users_with_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.users_with_roles(_t(spark, tables_dir, "app_users"), _t(spark, tables_dir, "user_roles"))


def search_users(spark: SparkSession, tables_dir: str, query: str = "ka") -> DataFrame:
    return ac.search_users(_t(spark, tables_dir, "app_users"), _t(spark, tables_dir, "user_roles"), query)


def primary_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.primary_role(_t(spark, tables_dir, "app_users"), _t(spark, tables_dir, "user_roles"))


def permission_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.permission_audit(
        _t(spark, tables_dir, "audit_logs"),
        _t(spark, tables_dir, "app_users"),
        _t(spark, tables_dir, "user_roles"),
    )


def valid_sessions(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return ac.valid_sessions(
        _t(spark, tables_dir, "logins"),
        _t(spark, tables_dir, "app_users"),
        _t(spark, tables_dir, "user_roles"),
        as_of,
    )


def role_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.role_distribution(_t(spark, tables_dir, "user_roles"))


def session_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.session_mismatches(_t(spark, tables_dir, "audit_logs"), _t(spark, tables_dir, "logins"))


def validate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.validate_contacts(_t(spark, tables_dir, "app_users"))


def lifecycle_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.lifecycle_status(_t(spark, tables_dir, "app_users"))


def unique_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fieldpulse.operators.handles import unique_handles as handles

    return handles(_t(spark, tables_dir, "app_users"))


def trailing_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.trailing_attempts(_t(spark, tables_dir, "logins"))


def suspicious_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.suspicious_logins(_t(spark, tables_dir, "logins"))


def recent_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.recent_by_user(_t(spark, tables_dir, "audit_logs"), _t(spark, tables_dir, "logins"))


def recent_activity(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    return ac.recent_activity(_t(spark, tables_dir, "audit_logs"), _t(spark, tables_dir, "app_users"), limit)


def failed_logins(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return ac.failed_logins(_t(spark, tables_dir, "logins"), as_of)


def account_admin_overview(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return ac.account_overview(_t(spark, tables_dir, "app_users"), _t(spark, tables_dir, "logins"), as_of)


def account_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ac.account_overview(_t(spark, tables_dir, "app_users"), _t(spark, tables_dir, "logins"), AS_OF)


def access_incident_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None, gap_minutes: int = 30) -> DataFrame:
    """Gather the security warnings about each account into incidents; write each warning with the start of its incident."""
    out = output_dir or new_run_dir(spark, "incidents")
    tables = [_t(spark, tables_dir, n) for n in ("logins", "audit_logs", "app_users", "user_roles")]
    inc.account_warnings(*tables).write.mode("errorifexists").parquet(f"{out}/warnings")
    with_starts = inc.with_incidents(spark.read.parquet(f"{out}/warnings"), gap_minutes)
    with_starts.write.mode("errorifexists").parquet(f"{out}/incident_warnings")
    return inc.incidents(spark.read.parquet(f"{out}/incident_warnings"))


ERASURE_TABLES = ("app_users", "user_roles", "logins", "audit_logs")


def record_erasure(
    spark: SparkSession,
    tables_dir: str,
    account_ids: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase accounts with their dependent rows into new snapshots; count what was removed.

    ``account_ids`` is a DataFrame with an ``id`` column; by default the banned accounts.
    Snapshots go to a new folder, never over a table being read.
    """
    out = output_dir or new_run_dir(spark, "erasure")
    tables = {n: _t(spark, tables_dir, n) for n in ERASURE_TABLES}
    ids = account_ids if account_ids is not None else tables["app_users"].filter("is_banned").select("id")
    kept = ac.erase_accounts(tables, ids)
    counts = None
    for name in ERASURE_TABLES:
        kept[name].write.mode("errorifexists").parquet(f"{out}/{name}")
        before = tables[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_b"), F.lit(0).alias("_a"))
        after = spark.read.parquet(f"{out}/{name}").select(
            F.lit(name).alias("table_name"), F.lit(0).alias("_b"), F.lit(1).alias("_a")
        )
        part = before.unionByName(after)
        counts = part if counts is None else counts.unionByName(part)
    summary = counts.groupBy("table_name").agg(
        F.sum("_b").cast("bigint").alias("rows_before"), F.sum("_a").cast("bigint").alias("rows_after")
    )
    return summary.select(
        "table_name",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "rows_after",
    )
