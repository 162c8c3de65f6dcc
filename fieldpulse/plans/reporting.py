"""Report content jobs and the programme scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.operators import budget as bud
from fieldpulse.operators import indicators as ind
from fieldpulse.operators import quarters
from fieldpulse.operators import reporting as rp
from fieldpulse.operators import response, risk
from fieldpulse.session import new_run_dir
from fieldpulse.sources.tables import read_table
from fieldpulse.sources.writes import write_by_value


def _obs(spark, tables_dir):
    return read_table(spark, tables_dir, "indicator_obs")


def report_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Formatted performance-table rows, written partitioned by programme."""
    out = output_dir or new_run_dir(spark, "report-rows")
    return write_by_value(rp.report_rows(_obs(spark, tables_dir)), out, "programme_id")


def programme_report_content(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Figures and brief text of every programme's report, written partitioned by programme."""
    out = output_dir or new_run_dir(spark, "report-content")
    return write_by_value(rp.programme_content(_obs(spark, tables_dir)), out, "programme_id")


def report_briefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.report_briefs(_obs(spark, tables_dir), read_table(spark, tables_dir, "logframes"))


def narrative_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.narrative_blocks(read_table(spark, tables_dir, "documents"))


def parse_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.parse_assessments(read_table(spark, tables_dir, "conversations"))


def programme_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per programme: achievement, rule risk and budget burn side by side.

    Indicator programmes are linked to budget programmes through the smallest framework
    programme name recorded for the programme id.
    """
    obs = _obs(spark, tables_dir)
    overall = ind.overall_summary(obs).select("programme_id", "total_indicators", "off_track", "overall_pct")
    high = risk.risk_summary(obs).select("programme_id", F.col("high").alias("high_risk"))
    names = quarters.framework_names(read_table(spark, tables_dir, "logframes"))
    kpis = bud.budget_kpis(
        bud.budget_tracking(read_table(spark, tables_dir, "budget_lines"), read_table(spark, tables_dir, "expenditure"))
    ).select("programme_name", "total_budget", "total_spent", "overall_utilisation")
    out = overall.join(high, "programme_id", "left").join(names, "programme_id", "left")
    out = out.join(kpis, "programme_name", "left")
    return out.select(
        "programme_id",
        "programme_name",
        "total_indicators",
        "off_track",
        "overall_pct",
        "high_risk",
        "total_budget",
        "total_spent",
        "overall_utilisation",
    )


def programme_quarter_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, t) for t in ("indicator_obs", "logframes", "budget_lines", "expenditure"))
    return quarters.programme_quarter_review(*tables)


def reporting_compliance_run(spark: SparkSession, tables_dir: str, grace_days: int = 30) -> DataFrame:
    return quarters.reporting_compliance(_obs(spark, tables_dir), grace_days)


def double_reporting_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarters.double_reporting(_obs(spark, tables_dir))


def response_gap_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response.response_gaps(_obs(spark, tables_dir), read_table(spark, tables_dir, "three_w"))


def presence_change_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the changes of presence and their number per place, quarter and kind; return the changes."""
    out = output_dir or new_run_dir(spark, "presence-change")
    response.presence_change(read_table(spark, tables_dir, "three_w")).write.mode("errorifexists").parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    counts = changes.groupBy("admin1", "quarter", "change").agg(F.count(F.lit(1)).alias("organisations"))
    counts.write.mode("errorifexists").parquet(f"{out}/changes_per_place")
    return changes
