"""Streaming jobs: request rate limits, login alerts and the quality monitor.

Each job reads a landed table as a file stream, keeps its state under a checkpoint in
the shared folder, writes every micro-batch exactly once (see
:mod:`fieldpulse.streaming.sink`) and returns the final result read from that output.
With ``trigger="availableNow"`` the query processes what has landed and stops;
rerunning with the same ``output_dir`` resumes from the checkpoint. With a processing-time
trigger such as ``"1 minute"`` the query keeps running and the job returns a
:class:`RunningStream`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldpulse.functions.rules import RATE_LIMITS
from fieldpulse.operators import quality as q
from fieldpulse.session import new_run_dir
from fieldpulse.streaming import ordered as od
from fieldpulse.streaming.sink import latest_per_key, read_committed, read_table_stream, write_batch

MICROS = 1_000_000


@dataclass(frozen=True)
class RunningStream:
    """A stream that keeps running: ``query`` stops it, ``result()`` reads what it has committed."""

    query: StreamingQuery
    result: Callable[[], DataFrame]


def request_kind(kind_col):
    """Endpoint kind, 'api' when null or unknown."""
    return F.when(kind_col.isin(*RATE_LIMITS), kind_col).otherwise(F.lit("api"))


RATE_RULE = od.OrderedRule(
    keys=("ip_address", "kind"),
    lookback_us=max(w for _, w in RATE_LIMITS.values()) * MICROS,
    decide=od.sliding_admission(
        lambda key: RATE_LIMITS.get(key[1], RATE_LIMITS["api"])[0],
        lambda key: RATE_LIMITS.get(key[1], RATE_LIMITS["api"])[1] * MICROS,
    ),
)

SWITCH_RULE = od.OrderedRule(
    keys=("user_id",), lookback_us=60 * MICROS, decide=od.quick_switch(60 * MICROS), text_column="ip_address"
)

LOCKOUT_RULE = od.OrderedRule(
    keys=("identifier",), lookback_us=900 * MICROS, decide=od.window_count(5, 900 * MICROS)
)


def _start(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: str, result: Callable[[], DataFrame]
) -> DataFrame | RunningStream:
    """Run the stream: its result once all landed rows are processed, or the running stream."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger != "availableNow":
        return RunningStream(writer.trigger(processingTime=trigger).start(), result)
    writer.trigger(availableNow=True).start().awaitTermination()
    return result()


def _latest(spark: SparkSession, table: str, key: str, schema: StructType | str) -> DataFrame:
    """The newest committed row of each key; no rows, in the given columns, before the first commit."""
    rows = read_committed(spark, table)
    return spark.createDataFrame([], schema) if rows is None else latest_per_key(rows, key)


def _decide(
    events: DataFrame, rule: od.OrderedRule, lateness: str | None, out: str, name: str, trigger: str, shape: Callable[[DataFrame], DataFrame]
) -> DataFrame | RunningStream:
    """Decide every event by ``rule`` and keep the newest decision of each in the table ``name``."""
    spark, table = events.sparkSession, f"{out}/{name}"
    decided = od.decide_stream(events, rule, "created_at", lateness)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, batch, table, batch_id)

    return _start(decided, sink, f"{out}/checkpoint", trigger, lambda: shape(_latest(spark, table, "id", decided.schema)))


def rate_limit_requests(audit_logs: DataFrame) -> DataFrame:
    return audit_logs.select("id", "ip_address", request_kind(F.col("endpoint_kind")).alias("kind"), "created_at")


def _rate_result(decided: DataFrame) -> DataFrame:
    return decided.select(
        "id", "ip_address", "kind", F.timestamp_micros("ts").alias("created_at"), F.col("d").alias("admitted")
    )


def access_rate_limit_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    trigger: str = "availableNow",
    files_per_batch: int | None = None,
) -> DataFrame | RunningStream:
    """Admit or reject each request under per-address, per-kind sliding-window limits."""
    out = output_dir or new_run_dir(spark, "rate-limit")
    requests = rate_limit_requests(read_table_stream(spark, tables_dir, "audit_logs", files_per_batch))
    return _decide(requests, RATE_RULE, lateness, out, "decisions", trigger, _rate_result)


def rate_limit_batch(audit_logs: DataFrame) -> DataFrame:
    """The rate-limit decisions over a whole table at once."""
    return _rate_result(od.decide_batch(rate_limit_requests(audit_logs), RATE_RULE, "created_at"))


def _switch_input(logins: DataFrame) -> DataFrame:
    return logins.filter(F.col("user_id").isNotNull()).select("id", "user_id", "ip_address", "created_at")


def _switch_result(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("d")).select(
        "id",
        "user_id",
        F.timestamp_micros("ts").alias("created_at"),
        F.col("s").alias("ip_address"),
        F.col("prev_s").alias("previous_ip"),
        (F.col("n") / MICROS).cast("double").alias("seconds_since_previous"),
    )


def suspicious_login_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    trigger: str = "availableNow",
    files_per_batch: int | None = None,
) -> DataFrame | RunningStream:
    """Flag logins under a minute after the account's previous one from another address."""
    out = output_dir or new_run_dir(spark, "suspicious-logins")
    logins = _switch_input(read_table_stream(spark, tables_dir, "logins", files_per_batch))
    return _decide(logins, SWITCH_RULE, lateness, out, "alerts", trigger, _switch_result)


def suspicious_login_batch(logins: DataFrame) -> DataFrame:
    return _switch_result(od.decide_batch(_switch_input(logins), SWITCH_RULE, "created_at"))


def _lockout_input(logins: DataFrame) -> DataFrame:
    return logins.filter(~F.col("successful")).select("id", "identifier", "created_at")


def _lockout_result(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("d")).select(
        "id", "identifier", F.timestamp_micros("ts").alias("created_at"), F.col("n").alias("failures_in_window")
    )


def failed_login_lockout_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    trigger: str = "availableNow",
    files_per_batch: int | None = None,
) -> DataFrame | RunningStream:
    """Raise a lockout when an identifier reaches five failures within fifteen minutes."""
    out = output_dir or new_run_dir(spark, "lockouts")
    failures = _lockout_input(read_table_stream(spark, tables_dir, "logins", files_per_batch))
    return _decide(failures, LOCKOUT_RULE, lateness, out, "alerts", trigger, _lockout_result)


def lockout_batch(logins: DataFrame) -> DataFrame:
    return _lockout_result(od.decide_batch(_lockout_input(logins), LOCKOUT_RULE, "created_at"))


FILE_BUCKETS = 64
# Rows that one task of the quality monitor compares to find copies and duplicates.
TASK_ROWS = 100_000
MONITOR_COLUMNS = (
    "source_file string, rows_before bigint, completeness double, uniqueness double, quality_score double, "
    "quality_grade string, scored_at timestamp, band string"
)


def _monitor_batch(spark: SparkSession, out: str):
    rows_table, history_table = f"{out}/file_rows", f"{out}/history"

    bucket = F.pmod(F.xxhash64("source_file"), F.lit(FILE_BUCKETS))

    def tasks(rows: DataFrame) -> int:
        return max(spark.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Rows are dealt out before copies are looked for: a task that did so for all rows it
        # scans would hold as many as fit a file split. Each task writes to few buckets.
        parts = tasks(batch)
        share = F.pmod(F.xxhash64("obs_id"), F.lit(-(-parts // FILE_BUCKETS)))
        narrow = q.narrow_rows(batch, keep=["programme_id", "uploaded_at"]).withColumns({"file_bucket": bucket, "_share": share})
        narrow = narrow.repartition(parts, "file_bucket", "_share").distinct().drop("_share")
        write_batch(spark, narrow, rows_table, batch_id, partition_by=["file_bucket"])
        touched = batch.select("source_file").distinct()
        # At most FILE_BUCKETS small values: the buckets to read back, so the rows of
        # untouched files are pruned at the scan.
        buckets = [r[0] for r in touched.select(bucket).distinct().collect()]
        rows = read_committed(spark, rows_table).filter(F.col("file_bucket").isin(buckets)).drop("batch_id")
        # Every row of a touched file, whichever batch brought it; copies count once.
        file_rows = rows.join(touched, "source_file", "left_semi")
        once = file_rows.repartition(tasks(rows), "source_file", "_fp1", "_fp2").distinct()
        scores = q.service_score(q.stats_from_rows(once))
        meta = file_rows.groupBy("source_file").agg(
            F.max("uploaded_at").alias("scored_at"), F.min("programme_id").alias("programme_id")
        )
        history = scores.join(meta, "source_file").withColumn("band", q.history_band(F.col("quality_score")))
        write_batch(spark, history, history_table, batch_id)

    return handle


def quality_monitor_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    trigger: str = "availableNow",
    files_per_batch: int | None = None,
) -> DataFrame | RunningStream:
    """Score each uploaded file as its rows arrive and keep its latest score.

    Each micro-batch rescores only the files it touched, from all their rows so far,
    and appends one history row per touched file; the newest row per file is the result.
    """
    out = output_dir or new_run_dir(spark, "quality-monitor")
    obs = read_table_stream(spark, tables_dir, "indicator_obs", files_per_batch)
    return _start(
        obs, _monitor_batch(spark, out), f"{out}/checkpoint", trigger,
        lambda: _latest(spark, f"{out}/history", "source_file", MONITOR_COLUMNS).select(*[c.split()[0] for c in MONITOR_COLUMNS.split(", ")]),
    )
