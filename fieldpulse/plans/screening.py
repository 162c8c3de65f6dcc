"""Personal-data screening and document security audit jobs."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.operators import masking
from fieldpulse.operators import privacy as pv
from fieldpulse.operators import textscan as ts
from fieldpulse.session import new_run_dir
from fieldpulse.sources.tables import MONITORING_TABLES, read_tables

# Tables screened cell by cell, and the (wider) set screened by column name.
VALUE_SCREENED = (
    "indicator_obs", "budget_lines", "expenditure", "three_w", "logframes", "logframe_entries",
    "app_users", "logins", "audit_logs",
)
SCREENING_TABLES = (
    "indicator_obs", "budget_lines", "expenditure", "three_w", "logframes", "logframe_entries",
    "app_users", "user_roles", "logins", "audit_logs",
)


def pii_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, MONITORING_TABLES)
    return pv.pii_columns(pv.column_catalogue(spark, tables))


def pii_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.pii_values(read_tables(spark, tables_dir, VALUE_SCREENED))


def responsibility_summary(
    spark: SparkSession, tables_dir: str, consent: dict[str, bool] | None = None
) -> DataFrame:
    tables = read_tables(spark, tables_dir, MONITORING_TABLES)
    flags = pv.pii_columns(pv.column_catalogue(spark, tables))
    return pv.responsibility_summary(spark, MONITORING_TABLES, flags, consent)


def data_responsibility_screening(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen names and cells of every table; write the per-table verdicts (consent unknown)."""
    out = output_dir or new_run_dir(spark, "responsibility")
    tables = read_tables(spark, tables_dir, SCREENING_TABLES)
    catalogue = pv.column_catalogue(spark, tables)
    flags = pv.screening(catalogue, pv.pii_values(tables))
    flags.write.mode("errorifexists").parquet(f"{out}/flags")
    written = spark.read.parquet(f"{out}/flags")
    pv.responsibility_summary(
        spark, SCREENING_TABLES, written.filter("flag_type = 'column_name'")
    ).write.mode("errorifexists").parquet(f"{out}/summary")
    return written


def _texts(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("documents", "audit_logs"))
    return ts.texts_from(t["documents"], t["audit_logs"]), t["documents"]


def sensitive_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.sensitive_text(_texts(spark, tables_dir)[0])


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.secret_scan(_texts(spark, tables_dir)[0])


def risky_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.risky_patterns(_texts(spark, tables_dir)[0])


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.corpus_statistics(_texts(spark, tables_dir)[1])


def findings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts, documents = _texts(spark, tables_dir)
    return ts.findings_summary(ts.security_findings(texts), ts.corpus_statistics(documents))


def document_security_audit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan every document and audit payload; write findings, the gate and corpus size."""
    out = output_dir or new_run_dir(spark, "security-audit")
    texts, documents = _texts(spark, tables_dir)
    ts.security_findings(texts).write.mode("errorifexists").parquet(f"{out}/findings")
    findings = spark.read.parquet(f"{out}/findings")
    ts.corpus_statistics(documents).write.mode("errorifexists").parquet(f"{out}/corpus_statistics")
    corpus = spark.read.parquet(f"{out}/corpus_statistics")
    ts.findings_summary(findings, corpus).write.mode("errorifexists").parquet(f"{out}/findings_summary")
    return findings


def personal_data_masking_run(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, secret: str | None = None
) -> DataFrame:
    """Write copies of indicator, audit and activity data that can be shared, and return the cells that were masked.

    Contact names get codes that depend on ``secret``. Pass the same one to get the same codes in
    every run; without it, each run draws a new one and forgets it.
    """
    out = output_dir or new_run_dir(spark, "shareable")
    tables = read_tables(spark, tables_dir, ["indicator_obs", "audit_logs", "three_w"])
    sources = {
        "indicator_obs": (tables["indicator_obs"].distinct(), "obs_id", "notes"),
        "audit_logs": (tables["audit_logs"], "id", "details"),
    }
    cells = []
    for name, (rows, record_id, column) in sources.items():
        masking.with_contacts_masked(rows, column).drop("emails", "phones").write.mode("errorifexists").parquet(f"{out}/{name}")
        texts = tables[name].select(record_id, column).distinct()
        cells.append(masking.masked_cells(masking.with_contacts_masked(texts, column), name, record_id, column))
    masking.shareable_presence(tables["three_w"], secret or token_hex(32)).write.mode("errorifexists").parquet(f"{out}/three_w")
    return cells[0].unionByName(cells[1])
