"""Security warnings about accounts, gathered into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.operators.access import MICROS, lockouts, permission_audit, session_mismatches, suspicious_logins

KINDS = ("suspicious_logins", "lockouts", "session_mismatches", "denied_actions")


def account_warnings(logins: DataFrame, audit_logs: DataFrame, app_users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """(kind, id, user_id, created_at, ip_address): one row for each event and kind of warning it raises.

    Events without an account are left out; accounts that don't exist count.
    """
    denied = permission_audit(audit_logs, app_users, user_roles).filter(~F.col("allowed"))
    of_logins = {"suspicious_logins": suspicious_logins(logins), "lockouts": lockouts(logins)}
    of_requests = {"session_mismatches": session_mismatches(audit_logs, logins), "denied_actions": denied}
    found = []
    for events, rules in ((logins, of_logins), (audit_logs, of_requests)):
        first, second = (rows.select(F.lit(kind).alias("kind"), "id") for kind, rows in rules.items())
        facts = events.filter("user_id is not null").groupBy("id").agg(F.min(F.struct("user_id", "created_at", "ip_address")).alias("event"))
        found.append(first.unionByName(second).distinct().join(facts, "id").select("kind", "id", "event.*"))
    return found[0].unionByName(found[1])


def with_incidents(warnings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Add ``started_at``: the time of the first warning of the incident that each warning belongs to.

    An account's next warning belongs to the same incident if it comes at most ``gap_minutes``
    after the one before. Warnings are compared day by day; of the days before, one row for each
    tells when the last warning was and when its incident began, so that an account with very many
    warnings is spread over tasks.
    """
    at = F.unix_micros("created_at")
    rows = warnings.withColumn("_day", F.floor(at / (86_400 * MICROS)))
    account_days = Window.partitionBy("user_id").orderBy("_day")
    within_day = Window.partitionBy("user_id", "_day").orderBy("created_at")
    last = rows.groupBy("user_id", "_day").agg(F.max("created_at").alias("_last"))
    last = last.select("user_id", "_day", F.lag("_last").over(account_days).alias("_before"))
    rows = rows.join(last, ["user_id", "_day"])
    previous = F.coalesce(F.lag("created_at").over(within_day), F.col("_before"))
    begins = F.coalesce(at - F.unix_micros(previous) > gap_minutes * 60 * MICROS, F.lit(True))
    rows = rows.withColumn("_begins", F.when(begins, F.col("created_at")))
    carried = rows.groupBy("user_id", "_day").agg(F.max("_begins").alias("_begun"))
    earlier = account_days.rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("user_id", "_day", F.max("_begun").over(earlier).alias("_carried"))
    started = F.coalesce(F.max("_begins").over(within_day), F.col("_carried"))
    return rows.join(carried, ["user_id", "_day"]).withColumn("started_at", started).select(*warnings.columns, "started_at")


def incidents(warnings: DataFrame) -> DataFrame:
    """One row per account and incident: its span, its warnings by kind and how many addresses took part."""
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]
    return warnings.groupBy("user_id", "started_at").agg(
        F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("warnings"), *counts, F.countDistinct("ip_address").alias("addresses")
    )
