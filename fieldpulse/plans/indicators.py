"""Indicator analysis jobs over the landed ``indicator_obs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.functions.values import null_if_missing
from fieldpulse.operators import indicators as ind
from fieldpulse.operators import anomalies, risk
from fieldpulse.session import new_run_dir
from fieldpulse.sources.tables import read_table


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "indicator_obs")


def achievement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.achievement(_obs(spark, tables_dir))


def off_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.off_track(_obs(spark, tables_dir))


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.sector_summary(_obs(spark, tables_dir))


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.period_summary(_obs(spark, tables_dir))


def location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.location_summary(_obs(spark, tables_dir))


def sector_period_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.sector_period_trend(_obs(spark, tables_dir))


def overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.overall_summary(_obs(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.status_distribution(_obs(spark, tables_dir))


def top_performers(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return ind.top_performers(_obs(spark, tables_dir), n)


def bottom_performers(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return ind.bottom_performers(_obs(spark, tables_dir), n)


def indicator_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.grouping_sets_summary(_obs(spark, tables_dir))


def indicator_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.indicator_anomalies(_obs(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ind.preview(_obs(spark, tables_dir), n)


MONITORING_COLUMNS = (
    "obs_id",
    "programme_id",
    "indicator_name",
    "sector",
    "target",
    "achieved",
    "variance",
    "pct_achievement",
    "status",
    "risk_score",
    "risk_level",
)


def monitoring_rows(obs: DataFrame) -> DataFrame:
    """Analysed indicator rows with their rule-based risk; missing cells are null.

    Period and location are kept as well, so every summary can be built from these rows.
    """
    rows = ind.analysed(obs, keep=["indicator_name", "sector", "reporting_period", "location"])
    rows = risk.with_rule_risk(rows)
    return rows.select(
        *MONITORING_COLUMNS,
        *[null_if_missing(c).alias(c) for c in ("reporting_period", "location")],
    ).withColumns({c: null_if_missing(c) for c in ("indicator_name", "sector")})


def indicator_monitoring_run(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse every indicator row and write the analysis tables.

    The analysed rows are written once, partitioned by ``programme_id``; the sector,
    period, location and overall summaries and the top and bottom three performers per
    programme are then computed from that narrow table instead of deduplicating and
    coercing the landed rows again for each of them. Returns the analysed rows.
    """
    out = output_dir or new_run_dir(spark, "indicator-monitoring")
    rows_path = f"{out}/analysed_rows"
    rows = monitoring_rows(_obs(spark, tables_dir))
    rows.hint("rebalance", "programme_id").write.mode("errorifexists").partitionBy("programme_id").parquet(rows_path)
    written = spark.read.parquet(rows_path).withColumn("programme_id", F.col("programme_id").cast("bigint"))
    for name, df in ind.summaries_from_rows(written).items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return written.select(*MONITORING_COLUMNS)
