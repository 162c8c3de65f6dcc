"""Rule scans over text: personal data, hard-coded secrets and risky code.

Texts are a table ``(source_table, doc_id, text[, source])``. Each rule family becomes
part of one array of ``when(rlike)`` findings, compacted and exploded, so every text is read
once, whatever the families asked for, and no matched text is ever output. Repeated ``doc_id`` rows give one
finding per rule (a distinct over the narrow finding rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.rules import RISKY_RULES, SECRET_RULES, SENSITIVE_TEXT_RULES, SKIPPED_SOURCES
from fieldpulse.sources.tables import spread

# (?d): only '\n' ends a line for '.', as in the rule definitions.
_CASELESS = "(?iUd)"
_CASED = "(?Ud)"


def texts_from(documents: DataFrame | None = None, audit_logs: DataFrame | None = None) -> DataFrame:
    """Documents and audit payloads as one text table."""
    parts = []
    if documents is not None:
        parts.append(
            documents.select(
                F.lit("documents").alias("source_table"),
                "doc_id",
                "text",
                F.col("source").alias("source"),
            )
        )
    if audit_logs is not None:
        parts.append(
            audit_logs.select(
                F.lit("audit_logs").alias("source_table"),
                F.col("id").alias("doc_id"),
                F.col("details").alias("text"),
                F.lit(None).cast("string").alias("source"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spread(out)


def _finding(family: str, rule, severity: str):
    return F.struct(F.lit(family).alias("family"), rule.alias("rule"), F.lit(severity).alias("severity"))


def _matching(family: str, rules, flags: str, severity: str) -> list:
    """A finding for each rule that the text matches, else null."""
    return [F.when(F.col("text").rlike(flags + pattern), _finding(family, F.lit(rule), severity)) for rule, pattern in rules]


def _first_matching() -> list:
    """For each family of risky code the first rule that the text matches, unless its source is skipped."""
    skipped = F.lit(False)
    for s in SKIPPED_SOURCES:
        skipped = skipped | F.coalesce(F.col("source").contains(s), F.lit(False))
    found = []
    for family, severity, rules in RISKY_RULES:
        first = F.coalesce(*[F.when(F.col("text").rlike(_CASED + pattern), F.lit(rule)) for rule, pattern in rules])
        found.append(F.when(~skipped & first.isNotNull(), _finding(family, first, severity)))
    return found


def _found(texts: DataFrame, findings: list) -> DataFrame:
    hits = F.explode(F.array_compact(F.array(*findings))).alias("f")
    return texts.filter(F.col("text").isNotNull()).select("source_table", "doc_id", hits).select("source_table", "doc_id", "f.*").distinct()


def _sensitive() -> list:
    return _matching("sensitive", SENSITIVE_TEXT_RULES, _CASELESS, "info")


def _secrets() -> list:
    return _matching("secret", SECRET_RULES, _CASED, "critical")


def sensitive_text(texts: DataFrame) -> DataFrame:
    """Texts holding e-mail addresses, phone numbers, passwords, tokens or API keys."""
    return _found(texts, _sensitive()).select("source_table", "doc_id", "rule")


def secret_scan(texts: DataFrame) -> DataFrame:
    """Texts that hard-code quoted secrets; every finding is critical."""
    return _found(texts, _secrets()).select("source_table", "doc_id", "rule", "severity")


def risky_patterns(texts: DataFrame) -> DataFrame:
    """First matching rule per family: string-built SQL (critical), unescaped HTML (medium)."""
    return _found(texts, _first_matching())


def security_findings(texts: DataFrame) -> DataFrame:
    """The findings of all three scans, from one pass over the texts."""
    risky = [f.withField("family", F.lit("risky")) for f in _first_matching()]
    return _found(texts, [*_sensitive(), *_secrets(), *risky])


def line_count(text):
    """Line breaks plus one for a non-empty text that does not end with one; null is 0."""
    breaks = F.coalesce(F.length(text) - F.length(F.regexp_replace(text, "\n", "")), F.lit(0))
    tail = F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return (breaks + F.coalesce(tail, F.lit(0))).cast("bigint")


def corpus_statistics(documents: DataFrame) -> DataFrame:
    """Documents, total lines, floored mean lines, longest document and a size score."""
    lines = documents.select(line_count(F.col("text")).alias("lines"))
    out = lines.agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.max("lines"), F.lit(0)).cast("bigint").alias("longest"),
    )
    return out.select(
        "documents",
        "total_lines",
        F.when(F.col("documents") > 0, F.floor(F.col("total_lines") / F.col("documents")))
        .otherwise(0)
        .cast("bigint")
        .alias("avg_lines"),
        "longest",
        F.when(F.col("longest") > 500, 6).otherwise(7).cast("int").alias("score"),
    )


def findings_summary(findings: DataFrame, area_scores: DataFrame) -> DataFrame:
    """Findings per severity, mean area score, its verdict band and the deployment gate."""
    # Findings and area scores go through one aggregate, so the single output row
    # needs no join of two one-row results.
    both = findings.select("severity", F.lit(None).cast("double").alias("_score")).unionByName(
        area_scores.select(F.lit(None).cast("string").alias("severity"), F.col("score").cast("double").alias("_score"))
    )
    sev = F.col("severity")
    out = both.agg(
        F.count_if(sev == "critical").alias("critical"),
        F.count_if(sev == "high").alias("high"),
        F.count_if(sev == "medium").alias("medium"),
        F.count_if(sev.isNotNull() & ~sev.isin("critical", "high", "medium")).alias("info"),
        F.avg("_score").alias("avg_score"),
    )
    avg = F.col("avg_score")
    verdict = (
        F.when(avg >= 8, "Go for production")
        .when(avg >= 6, "Proceed with caution")
        .when(avg >= 4, "Needs improvement")
        .otherwise("Do not deploy")
    )
    gate = (
        F.when(F.col("critical") > 0, "No-Go")
        .when(F.col("high") > 5, "Conditional Go")
        .when(avg >= 7, "Go")
        .otherwise("No-Go")
    )
    return out.select(
        F.col("critical").cast("bigint").alias("critical"),
        F.col("high").cast("bigint").alias("high"),
        F.col("medium").cast("bigint").alias("medium"),
        F.col("info").cast("bigint").alias("info"),
        "avg_score",
        verdict.alias("verdict"),
        gate.alias("gate"),
    )
