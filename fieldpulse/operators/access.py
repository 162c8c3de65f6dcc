"""Accounts, roles, sessions and access events.

Login and audit histories are event tables. Per-identifier and per-user rules that look
back over a time window are computed on (key, time bucket) partitions with a halo: each
row is also copied into the next bucket when it lies within one window of that bucket's
start. A window frame inside (key, bucket) then sees every row it needs, so a hot key
(a service account making a large share of attempts) is spread over many tasks and the
result stays exact. Halo copies only serve as look-back and are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.rules import DEFAULT_ROLE, PERMISSIONS, ROLE_GRANTS, ROLE_NAMES
from fieldpulse.functions.values import strip
from fieldpulse.session import utc_timestamp
from fieldpulse.sources.tables import numbered

MICROS = 1_000_000


def role_name(role_id: Column) -> Column:
    out = F.lit(None).cast("string")
    for rid, name in sorted(ROLE_NAMES.items(), reverse=True):
        out = F.when(role_id == rid, F.lit(name)).otherwise(out)
    return out


def known_roles(user_roles: DataFrame) -> DataFrame:
    return user_roles.filter(F.col("role_id").isin(*ROLE_NAMES))


def primary_roles(user_roles: DataFrame) -> DataFrame:
    """Per user with a known role: the name of the smallest known role id."""
    return (
        known_roles(user_roles)
        .groupBy("user_id")
        .agg(F.min("role_id").alias("_role_id"))
        .select("user_id", role_name(F.col("_role_id")).alias("role"))
    )


def primary_role(app_users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """One role per account, 'Standard User' when it has no known role."""
    roles = primary_roles(user_roles)
    joined = app_users.select("id").join(roles, app_users["id"] == roles["user_id"], "left")
    return joined.select("id", F.coalesce(F.col("role"), F.lit(DEFAULT_ROLE)).alias("role"))


def account_order():
    """Newest account first, ties by id."""
    return (F.col("created_at").desc(), F.col("id").asc())


def users_with_roles(app_users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Every account with its sorted role names joined by ', ', newest account first."""
    names = known_roles(user_roles).select("user_id", role_name(F.col("role_id")).alias("name"))
    per_user = names.groupBy("user_id").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("roles")
    )
    joined = numbered(app_users.join(per_user, app_users["id"] == per_user["user_id"], "left"), account_order())
    return joined.select(
        F.col("position").cast("bigint").alias("position"),
        "id",
        "username",
        "full_name",
        "email",
        "is_active",
        "is_suspended",
        "is_banned",
        "email_verified",
        "created_at",
        "roles",
    )


def search_users(app_users: DataFrame, user_roles: DataFrame, query: str = "ka") -> DataFrame:
    """Accounts whose username, e-mail or full name contains ``query`` (case ignored;
    '%' and '_' in the query act as wildcards)."""
    pattern = "%" + query.lower() + "%"
    listed = users_with_roles(app_users, user_roles)
    hit = (
        F.lower(F.col("username")).like(pattern)
        | F.lower(F.col("email")).like(pattern)
        | F.lower(F.col("full_name")).like(pattern)
    )
    return listed.filter(F.coalesce(hit, F.lit(False))).select(
        "position", "id", "username", "full_name", "email", "roles"
    )


def grants(role: Column, action: Column) -> Column:
    """True when the role grants the permission named by ``action``."""
    out = F.lit(False)
    for name, perms in ROLE_GRANTS.items():
        out = out | ((role == name) & action.isin(*perms))
    return F.coalesce(out, F.lit(False))


def permission_audit(audit_logs: DataFrame, app_users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Each audited permission action marked allowed or denied for the actor's role."""
    actions = audit_logs.filter(F.col("action").isin(*PERMISSIONS)).select("id", "user_id", "action")
    roles = primary_role(app_users, user_roles).select(F.col("id").alias("_uid"), "role")
    joined = actions.join(roles, actions["user_id"] == roles["_uid"], "left")
    return joined.select(
        "id", "user_id", "action", "role", grants(F.col("role"), F.col("action")).alias("allowed")
    )


def sessions_from_logins(logins: DataFrame) -> DataFrame:
    """Sessions opened by successful logins, one per session id."""
    return (
        logins.filter(F.col("successful") & F.col("session_id").isNotNull())
        .select("session_id", "user_id", "created_at", "expires_at", "ip_address", "user_agent")
        .distinct()
    )


def valid_sessions(
    logins: DataFrame, app_users: DataFrame, user_roles: DataFrame, as_of: str = "2026-07-01 00:00:00"
) -> DataFrame:
    """Sessions valid at ``as_of``: open, unexpired, owned by a usable account."""
    t = utc_timestamp(as_of)
    sessions = sessions_from_logins(logins).filter(
        (F.col("created_at") <= t) & (F.col("expires_at") > t)
    )
    usable = app_users.filter(
        F.col("is_active") & ~F.col("is_suspended") & ~F.col("is_banned") & F.col("email_verified")
    ).select(F.col("id").alias("_uid"))
    roles = primary_role(app_users, user_roles).select(F.col("id").alias("_rid"), "role")
    out = sessions.join(usable, sessions["user_id"] == usable["_uid"], "inner")
    out = out.join(roles, out["user_id"] == roles["_rid"], "left")
    return out.select("session_id", "user_id", "created_at", "expires_at", "role")


def role_distribution(user_roles: DataFrame) -> DataFrame:
    """Assignments per role id 1-7, roles nobody holds included."""
    spark = user_roles.sparkSession
    roles = spark.createDataFrame(sorted(ROLE_NAMES.items()), "role_id bigint, role string")
    counts = known_roles(user_roles).groupBy("role_id").agg(F.count(F.lit(1)).alias("users"))
    return roles.join(counts, "role_id", "left").select(
        "role_id", "role", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")
    )


def _differs(a: Column, b: Column) -> Column:
    present = a.isNotNull() & (a != "") & b.isNotNull() & (b != "")
    return present & (a != b)


def session_mismatches(requests: DataFrame, logins: DataFrame) -> DataFrame:
    """Requests whose address or browser differs from the one that opened their session.

    ``requests`` may be a streaming DataFrame; the sessions side is then a static table.
    """
    sessions = sessions_from_logins(logins).select(
        "session_id", F.col("ip_address").alias("_s_ip"), F.col("user_agent").alias("_s_agent")
    )
    reqs = requests.filter(F.col("session_id").isNotNull()).select(
        "id", "session_id", "user_id", "ip_address", "user_agent"
    )
    joined = reqs.join(sessions, "session_id", "inner")
    out = joined.select(
        "id",
        "session_id",
        "user_id",
        _differs(F.col("ip_address"), F.col("_s_ip")).alias("ip_mismatch"),
        _differs(F.col("user_agent"), F.col("_s_agent")).alias("agent_mismatch"),
    )
    return out.filter(F.col("ip_mismatch") | F.col("agent_mismatch"))


def validate_contacts(app_users: DataFrame) -> DataFrame:
    """E-mail, phone and name checks per account, and e-mail addresses used twice."""
    email = strip("email")
    phone = strip("phone")
    normalised = F.lower(email)
    out = app_users.select(
        "id",
        normalised.alias("normalised_email"),
        F.coalesce(email.rlike(r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"), F.lit(False)).alias("email_valid"),
        F.when(F.col("phone").isNull() | (F.col("phone") == ""), F.lit(True))
        .otherwise(phone.rlike(r"(?U)^\+?[0-9\-\s]{7,20}$"))
        .alias("phone_valid"),
        F.coalesce(F.length(strip("full_name")) >= 3, F.lit(False)).alias("name_valid"),
    )
    shared = F.count(F.lit(1)).over(Window.partitionBy("normalised_email")) > 1
    return out.withColumn(
        "email_shared", F.when(F.col("normalised_email").isNull(), F.lit(False)).otherwise(shared)
    ).select("id", "normalised_email", "email_valid", "phone_valid", "name_valid", "email_shared")


def lifecycle_status(app_users: DataFrame) -> DataFrame:
    """Banned, else Suspended, else Active or Inactive."""
    status = (
        F.when(F.col("is_banned"), "Banned")
        .when(F.col("is_suspended"), "Suspended")
        .when(F.col("is_active"), "Active")
        .otherwise("Inactive")
    )
    return app_users.select("id", status.alias("status"))


def invitation_status(invitations: DataFrame, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Used, else Expired (expiry before ``as_of``), else Active; an unreadable expiry
    text counts as not expired."""
    t = utc_timestamp(as_of)
    expiry = F.col("expires_at")
    if dict(invitations.dtypes).get("expires_at") == "string":
        expiry = F.try_to_timestamp(expiry)
    status = (
        F.when(F.coalesce(F.col("used"), F.lit(False)), "Used")
        .when(F.coalesce(expiry < t, F.lit(False)), "Expired")
        .otherwise("Active")
    )
    return invitations.withColumn("status", status)


def one_per_id(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replayed copies share an id and are equal; keep one after projecting."""
    return events.select("id", *[c for c in columns if c != "id"]).distinct()


def one_per_id_within(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop replayed copies inside the (key, bucket) partitions the window rules use.

    Copies share their id and every column, so they land in the same (key, bucket)
    partition; numbering rows per id there reuses that exchange instead of shuffling the
    whole table once more by id.
    """
    w = Window.partitionBy(*keys, "_bucket", "id").orderBy("id")
    placed = rows.repartition(*keys, "_bucket")
    return placed.withColumn("_copy_no", F.row_number().over(w)).filter(F.col("_copy_no") == 1).drop("_copy_no")


def with_halo(
    rows: DataFrame, ts: str, bucket_seconds: int, halo_seconds: int
) -> DataFrame:
    """Add ``_bucket`` and ``_halo``: each row in its time bucket, plus a look-back copy
    in the next bucket when it lies within ``halo_seconds`` of that bucket's start."""
    if halo_seconds > bucket_seconds:
        raise ValueError("the halo must not exceed the bucket")
    micros = F.unix_micros(F.col(ts))
    bucket = F.floor(micros / (bucket_seconds * MICROS))
    next_start = (bucket + 1) * (bucket_seconds * MICROS)
    copies = F.when(
        micros >= next_start - halo_seconds * MICROS,
        F.array(F.struct(bucket.alias("b"), F.lit(False).alias("h")), F.struct((bucket + 1).alias("b"), F.lit(True).alias("h"))),
    ).otherwise(F.array(F.struct(bucket.alias("b"), F.lit(False).alias("h"))))
    return (
        rows.withColumn("_copy", F.explode(copies))
        .withColumn("_bucket", F.col("_copy.b"))
        .withColumn("_halo", F.col("_copy.h"))
        .drop("_copy")
    )


def trailing_attempts(
    logins: DataFrame,
    window_seconds: int = 300,
    max_attempts: int = 10,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Earlier attempts of the same identifier within the trailing window, per attempt.

    Earlier means before in (created_at, id) order with created_at > t - window; equal
    times with a smaller id count.
    """
    rows = logins.select("id", "identifier", "created_at")
    rows = one_per_id_within(with_halo(rows, "created_at", bucket_seconds, window_seconds), ["identifier"])
    rows = rows.withColumn("_us", F.unix_micros("created_at"))
    part = ["identifier", "_bucket"]
    in_range = F.count(F.lit(1)).over(
        Window.partitionBy(*part).orderBy("_us").rangeBetween(-(window_seconds * MICROS - 1), 0)
    )
    # Rows at the same time with an id >= this one's (itself included) are not earlier.
    ties_after = F.count(F.lit(1)).over(
        Window.partitionBy(*part, "_us").orderBy(F.col("id").desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = rows.withColumn("earlier_attempts", (in_range - ties_after).cast("bigint"))
    return counted.filter(~F.col("_halo")).select(
        "id",
        "identifier",
        "created_at",
        "earlier_attempts",
        (F.col("earlier_attempts") < max_attempts).alias("within_limit"),
    )


def suspicious_logins(
    logins: DataFrame, gap_seconds: int = 60, bucket_seconds: int = 86400
) -> DataFrame:
    """Attempts under ``gap_seconds`` after the same account's previous attempt from
    another address (null differs from a value). A user's first attempt is never flagged.

    A previous attempt more than ``gap_seconds`` back never flags, so a halo of that
    length is enough look-back.
    """
    rows = logins.select("id", "user_id", "created_at", "ip_address").filter(F.col("user_id").isNotNull())
    rows = one_per_id_within(with_halo(rows, "created_at", bucket_seconds, gap_seconds), ["user_id"])
    w = Window.partitionBy("user_id", "_bucket").orderBy("created_at", "id")
    prev_ts = F.lag("created_at").over(w)
    prev_ip = F.lag("ip_address").over(w)
    out = rows.withColumns({"_prev_ts": prev_ts, "previous_ip": prev_ip}).filter(~F.col("_halo"))
    gap = (F.unix_micros("created_at") - F.unix_micros("_prev_ts")) / MICROS
    out = out.withColumn("seconds_since_previous", gap.cast("double"))
    flagged = (
        F.col("_prev_ts").isNotNull()
        & (F.col("seconds_since_previous") < gap_seconds)
        & ~F.col("ip_address").eqNullSafe(F.col("previous_ip"))
    )
    return out.filter(flagged).select(
        "id", "user_id", "created_at", "ip_address", "previous_ip", "seconds_since_previous"
    )


def lockouts(
    logins: DataFrame,
    failures: int = 5,
    window_seconds: int = 900,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Failures that bring an identifier to ``failures`` within (t - window, t]."""
    rows = logins.select("id", "identifier", "created_at", "successful").filter(~F.col("successful"))
    rows = one_per_id_within(with_halo(rows, "created_at", bucket_seconds, window_seconds), ["identifier"])
    rows = rows.withColumn("_us", F.unix_micros("created_at"))
    part = ["identifier", "_bucket"]
    # Failures in (t - window, t]: everything in the range frame, minus equal-time rows
    # that come after this one in (created_at, id) order.
    in_range = F.count(F.lit(1)).over(
        Window.partitionBy(*part).orderBy("_us").rangeBetween(-(window_seconds * MICROS - 1), 0)
    )
    ties_after = F.count(F.lit(1)).over(
        Window.partitionBy(*part, "_us").orderBy(F.col("id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    counted = rows.withColumn("failures_in_window", (in_range - ties_after).cast("bigint"))
    return counted.filter(~F.col("_halo") & (F.col("failures_in_window") >= failures)).select(
        "id", "identifier", "created_at", "failures_in_window"
    )


def _newest(rows: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col("created_at").desc(), F.col("event_id").desc())
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def recent_by_user(audit_logs: DataFrame, logins: DataFrame, audits: int = 50, attempts: int = 20) -> DataFrame:
    """For every account, its newest audited actions and newest login attempts."""
    a = audit_logs.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        F.lit("audit").alias("kind"),
        F.col("id").alias("event_id"),
        "created_at",
        "ip_address",
        F.col("action").alias("detail"),
    )
    logins_one = one_per_id(logins, ["user_id", "created_at", "ip_address", "reason"])
    lg = logins_one.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        F.lit("login").alias("kind"),
        F.col("id").alias("event_id"),
        "created_at",
        "ip_address",
        F.col("reason").alias("detail"),
    )
    cols = ["user_id", "kind", "rank", "event_id", "created_at", "ip_address", "detail"]
    return _newest(a, ["user_id"], audits).select(*cols).unionByName(
        _newest(lg, ["user_id"], attempts).select(*cols)
    )


def _top(rows: DataFrame, n: int) -> DataFrame:
    """Global top n by (created_at desc, id desc), numbered; plans as a top-k merge."""
    top = rows.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(n)
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").desc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def recent_activity(audit_logs: DataFrame, app_users: DataFrame, limit: int = 100) -> DataFrame:
    """The newest audited actions across all accounts, with the actor's username."""
    top = _top(audit_logs.select("id", "user_id", "action", "ip_address", "created_at"), limit)
    users = app_users.select(F.col("id").alias("_uid"), "username")
    joined = top.join(users, top["user_id"] == users["_uid"], "left")
    return joined.select("rank", "id", "user_id", "username", "action", "ip_address", "created_at")


def failed_logins(
    logins: DataFrame, as_of: str = "2026-07-01 00:00:00", hours: int = 24, limit: int = 50
) -> DataFrame:
    """Newest failed attempts in (as_of - hours, as_of]."""
    t = utc_timestamp(as_of)
    rows = one_per_id(logins, ["user_id", "identifier", "ip_address", "reason", "created_at", "successful"])
    recent = rows.filter(
        ~F.col("successful")
        & (F.col("created_at") > t - F.expr(f"INTERVAL {int(hours)} HOURS"))
        & (F.col("created_at") <= t)
    )
    return _top(recent, limit).select(
        "rank", "id", "user_id", "identifier", "ip_address", "reason", "created_at"
    )


def account_overview(app_users: DataFrame, logins: DataFrame, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """One row of account, session and failed-login counts at ``as_of``.

    Both tables are reduced in one aggregate over their union, so no join of one-row
    results is needed.
    """
    t = utc_timestamp(as_of)
    users = app_users.select(
        F.lit(1).alias("_user"),
        "is_active",
        "is_suspended",
        "is_banned",
        "email_verified",
        F.lit(None).cast("string").alias("_session"),
        F.lit(None).cast("bigint").alias("_failed_id"),
    )
    open_session = F.col("successful") & (F.col("expires_at") > t) & (F.col("created_at") <= t)
    failed = (
        ~F.col("successful")
        & (F.col("created_at") > t - F.expr("INTERVAL 24 HOURS"))
        & (F.col("created_at") <= t)
    )
    events = logins.select(
        F.lit(None).cast("int").alias("_user"),
        F.lit(None).cast("boolean").alias("is_active"),
        F.lit(None).cast("boolean").alias("is_suspended"),
        F.lit(None).cast("boolean").alias("is_banned"),
        F.lit(None).cast("boolean").alias("email_verified"),
        F.when(open_session, F.col("session_id")).alias("_session"),
        F.when(failed, F.col("id")).alias("_failed_id"),
    )
    both = users.unionByName(events)
    return both.agg(
        F.count("_user").alias("total_users"),
        F.count_if(F.col("is_active") & ~F.col("is_suspended") & ~F.col("is_banned")).alias("active_users"),
        F.count_if(F.col("is_suspended")).alias("suspended_users"),
        F.count_if(F.col("is_banned")).alias("banned_users"),
        F.count_if(~F.col("email_verified")).alias("unverified_users"),
        F.count_distinct("_session").alias("active_sessions"),
        F.count_distinct("_failed_id").alias("failed_logins_24h"),
    )


def erase_accounts(
    tables: dict[str, DataFrame], account_ids: DataFrame
) -> dict[str, DataFrame]:
    """Each table without the rows of the given accounts (null user ids are kept)."""
    ids = account_ids.select(F.col("id").alias("_erase")).distinct()
    out = {}
    for name, df in tables.items():
        key = "id" if name == "app_users" else "user_id"
        out[name] = df.join(ids, df[key] == ids["_erase"], "left_anti")
    return out
