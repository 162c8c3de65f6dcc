"""Streams must equal their batch forms across micro-batches, arrival order and restarts.

The tables are split into files whose rows are spread over the whole time range, so
each micro-batch brings rows years out of order; the streams get a lateness allowance
that covers that range, which makes every re-decision path run.
"""

import os
import tempfile

from pyspark.sql import functions as F

from fieldpulse.operators import access as ac
from fieldpulse.operators import quality as q
from fieldpulse.plans import streams as st
from tests.support import rows_of

WHOLE_RANGE = "1200 days"


def _split_table(spark, source, name, parts, seed=7):
    """Copy a table into ``parts`` files whose rows are mixed across event time."""
    folder = tempfile.mkdtemp(prefix="stream-tables-")
    df = spark.read.parquet(os.path.join(source, f"{name}.parquet")).withColumn(
        "_part", F.floor(F.rand(seed) * parts)
    )
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def _same(a, b, cols):
    got = rows_of([r.asDict() for r in a.select(*cols).collect()], cols)
    want = rows_of([r.asDict() for r in b.select(*cols).collect()], cols)
    assert got == want


def test_suspicious_logins_stream_equals_window_form(spark, sf001):
    tables = _split_table(spark, sf001, "logins", 5)
    out = tempfile.mkdtemp(prefix="stream-out-")
    streamed = st.suspicious_login_stream(spark, tables, output_dir=out, lateness=None, files_per_batch=1)
    batch = ac.suspicious_logins(spark.read.parquet(f"{tables}/logins.parquet"))
    cols = ["id", "user_id", "created_at", "ip_address", "previous_ip", "seconds_since_previous"]
    assert streamed.count() > 0
    _same(streamed, batch, cols)


def test_lockout_stream_survives_restart(spark, sf001):
    full = _split_table(spark, sf001, "logins", 6, seed=11)
    files = sorted(f for f in os.listdir(f"{full}/logins.parquet") if f.endswith(".parquet"))
    first = tempfile.mkdtemp(prefix="stream-tables-")
    os.makedirs(f"{first}/logins.parquet")
    for f in files[:3]:
        os.link(f"{full}/logins.parquet/{f}", f"{first}/logins.parquet/{f}")
    out = tempfile.mkdtemp(prefix="stream-out-")
    st.failed_login_lockout_stream(spark, first, output_dir=out, lateness=WHOLE_RANGE, files_per_batch=1)
    for f in files[3:]:
        os.link(f"{full}/logins.parquet/{f}", f"{first}/logins.parquet/{f}")
    resumed = st.failed_login_lockout_stream(spark, first, output_dir=out, lateness=WHOLE_RANGE, files_per_batch=2)
    batch = ac.lockouts(spark.read.parquet(f"{full}/logins.parquet"))
    assert batch.count() > 0
    _same(resumed, batch, ["id", "identifier", "created_at", "failures_in_window"])


def _admit_by_hand(rows, limits):
    """Direct replay of the rule: per (address, kind) in (time, id) order, admit while
    fewer than the limit of earlier admitted requests lie inside the window."""
    keyed = {}
    for r in rows:
        keyed.setdefault((r["ip_address"], r["kind"]), []).append(r)
    out = {}
    for (_, kind), events in keyed.items():
        limit, window = limits[kind]
        admitted = []
        for e in sorted(events, key=lambda e: (e["created_at"], e["id"])):
            recent = [t for t in admitted if (e["created_at"] - t).total_seconds() < window]
            ok = len(recent) < limit
            if ok:
                admitted.append(e["created_at"])
            out[e["id"]] = ok
    return out


def test_rate_limit_stream_equals_replay(spark, sf001):
    tables = _split_table(spark, sf001, "audit_logs", 4, seed=3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    streamed = st.access_rate_limit_stream(spark, tables, output_dir=out, lateness=WHOLE_RANGE, files_per_batch=1)
    requests = st.rate_limit_requests(spark.read.parquet(f"{tables}/audit_logs.parquet"))
    expected = _admit_by_hand([r.asDict() for r in requests.collect()], st.RATE_LIMITS)
    got = {r["id"]: r["admitted"] for r in streamed.collect()}
    assert got == expected
    assert not all(expected.values())


def test_quality_monitor_stream_equals_batch_scores(spark, sf001):
    tables = _split_table(spark, sf001, "indicator_obs", 4, seed=5)
    out = tempfile.mkdtemp(prefix="stream-out-")
    streamed = st.quality_monitor_stream(spark, tables, output_dir=out, files_per_batch=1)
    obs = spark.read.parquet(f"{tables}/indicator_obs.parquet")
    batch = q.file_scores(obs)
    cols = ["source_file", "rows_before", "completeness", "uniqueness", "quality_score", "quality_grade", "scored_at", "band"]
    _same(streamed, batch, cols)


def test_batch_forms_equal_replay_and_window_forms(spark, sf001):
    requests_table = spark.read.parquet(f"{sf001}/audit_logs.parquet")
    requests = st.rate_limit_requests(requests_table)
    expected = _admit_by_hand([r.asDict() for r in requests.collect()], st.RATE_LIMITS)
    got = {r["id"]: r["admitted"] for r in st.rate_limit_batch(requests_table).collect()}
    assert got == expected
    logins = spark.read.parquet(f"{sf001}/logins.parquet")
    _same(st.lockout_batch(logins), ac.lockouts(logins), ["id", "identifier", "created_at", "failures_in_window"])
    cols = ["id", "user_id", "created_at", "ip_address", "previous_ip", "seconds_since_previous"]
    _same(st.suspicious_login_batch(logins), ac.suspicious_logins(logins), cols)
