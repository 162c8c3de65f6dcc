"""Data-quality statistics and the scores built on them.

Every score needs the same per-file figures: rows ``n``, columns ``c``, missing cells
``m`` and duplicate rows ``d``. They come from one two-step aggregate: rows are reduced
to a 128-bit fingerprint of their normalised cells per file (so long text never crosses
the shuffle), grouped by (file, fingerprint) with a count, then by file. Missing cells
compare equal in the fingerprint, as they do in the duplicate rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.values import is_missing, is_numeral, null_if_missing, ratio, round_row3
from fieldpulse.operators.indicators import one_per_obs
from fieldpulse.sources.tables import spread

# The columns of an uploaded indicator file, in file order.
FILE_COLUMNS = (
    "indicator_code",
    "indicator_name",
    "sector",
    "target",
    "achieved",
    "reporting_period",
    "location",
    "notes",
    "data_source",
)


def row_fingerprint(columns: Sequence[str]) -> list:
    """Two independent 64-bit hashes of normalised cells, nulls marked by position.

    Spark's hash skips null inputs, so each cell is preceded by its own null flag;
    otherwise (null, 'a') and ('a', null) would hash alike.
    """
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return [F.xxhash64(*parts), F.xxhash64(F.lit("fingerprint-2"), *parts)]


def narrow_rows(
    obs: DataFrame,
    file_col: str = "source_file",
    columns: Sequence[str] = FILE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One narrow row per landed row: fingerprint, missing-cell count, per-column flags."""
    fp1, fp2 = row_fingerprint(columns)
    missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    flags = {}
    for i, c in enumerate(columns):
        flags[f"_v{i}"] = F.col(c).isNotNull().cast("int")
        flags[f"_t{i}"] = F.coalesce(~is_numeral(c), F.lit(False)).cast("int")
    rows = spread(obs.select("obs_id", file_col, *keep, *columns))
    # Cells are compared with the missing tokens once; all that follows only asks for nulls.
    return rows.withColumns({c: null_if_missing(c) for c in columns}).select(
        "obs_id",
        file_col,
        *keep,
        fp1.alias("_fp1"),
        fp2.alias("_fp2"),
        missing.alias("_m"),
        *[v.alias(k) for k, v in flags.items()],
    )


def fingerprint_rows(
    obs: DataFrame,
    file_col: str = "source_file",
    columns: Sequence[str] = FILE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One narrow row per ``obs_id``: fingerprint, missing-cell count, per-column flags.

    The fingerprint and flags are computed before the distinct, so the shuffle that
    removes re-delivered copies carries a few numbers per row instead of its text.
    """
    return narrow_rows(obs, file_col, columns, keep).distinct()


def stats_from_rows(
    narrow: DataFrame, file_col: str = "source_file", columns: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Per file: n, m, distinct rows, d and the numeric and text column lists.

    A column is numeric in a file when it has a non-missing cell and every non-missing
    cell, trimmed, is a plain decimal numeral.
    """
    flags = [f"_v{i}" for i in range(len(columns))] + [f"_t{i}" for i in range(len(columns))]
    per_fp = narrow.groupBy(file_col, "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_m").alias("_m"),
        *[F.max(k).alias(k) for k in flags],
    )
    per_file = per_fp.groupBy(file_col).agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum("_m").cast("bigint").alias("m"),
        *[F.max(k).alias(k) for k in flags],
    )
    is_num = [(F.col(f"_v{i}") > 0) & (F.col(f"_t{i}") == 0) for i in range(len(columns))]
    return per_file.select(
        file_col,
        "n",
        "m",
        "distinct_rows",
        (F.col("n") - F.col("distinct_rows")).alias("d"),
        F.lit(len(columns)).alias("c"),
        F.array_compact(F.array(*[F.when(x, F.lit(c)) for x, c in zip(is_num, columns)])).alias("numeric_columns"),
        F.array_compact(F.array(*[F.when(~x, F.lit(c)) for x, c in zip(is_num, columns)])).alias("text_columns"),
    )


def file_statistics(
    obs: DataFrame, file_col: str = "source_file", columns: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Per file: n, m, distinct rows, d and column kinds, from the landed rows."""
    return stats_from_rows(fingerprint_rows(obs, file_col, columns), file_col, columns)


def completeness(stats) -> "F.Column":
    return 1 - ratio(F.col("m"), F.col("n") * F.col("c"))


def uniqueness(stats) -> "F.Column":
    return 1 - ratio(F.col("d"), F.col("n"))


def quality_metrics(stats: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Column counts by kind, missing cells, duplicates, completeness, uniqueness, mean."""
    comp, uniq = completeness(stats), uniqueness(stats)
    return stats.select(
        file_col,
        F.col("c").cast("int").alias("total_columns"),
        "numeric_columns",
        "text_columns",
        F.col("m").alias("missing_cells"),
        F.col("d").alias("duplicate_rows"),
        comp.alias("completeness"),
        uniq.alias("uniqueness"),
        ((comp + uniq) / 2).alias("overall"),
    )


def _clamp01(x):
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def service_grade(score):
    return (
        F.when(score >= 0.9, "A")
        .when(score >= 0.8, "B")
        .when(score >= 0.7, "C")
        .when(score >= 0.6, "D")
        .otherwise("F")
    )


def service_score(stats: DataFrame, file_col: str = "source_file") -> DataFrame:
    """The service score: mean of completeness and uniqueness, clamped, 3 decimals.

    The grade is taken from the unrounded score; no rows scores 1.
    """
    raw = F.when(F.col("n") == 0, F.lit(1.0)).otherwise(
        _clamp01((completeness(stats) + uniqueness(stats)) / 2)
    )
    return stats.select(
        file_col,
        F.col("n").alias("rows_before"),
        F.col("distinct_rows").alias("rows_after"),
        completeness(stats).alias("completeness"),
        uniqueness(stats).alias("uniqueness"),
        round_row3(raw).alias("quality_score"),
        service_grade(raw).alias("quality_grade"),
    )


def penalty_score(stats: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Fallback score: 1 - (missing rate + half the duplicate rate), graded A to D."""
    score = _clamp01(1 - (ratio(F.col("m"), F.col("n") * F.col("c")) + ratio(F.col("d"), F.col("n")) / 2))
    grade = F.when(score >= 0.9, "A").when(score >= 0.8, "B").when(score >= 0.7, "C").otherwise("D")
    good = score > 0.7
    return stats.select(
        file_col,
        score.alias("score"),
        grade.alias("grade"),
        F.when(good, 3).otherwise(1).cast("int").alias("passed_checks"),
        F.when(good, 0).otherwise(2).cast("int").alias("failed_checks"),
    )


def missing_score(stats: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Default score users see: missing cells only, floored at 0.1, graded A to C."""
    score = F.greatest(F.lit(0.1), 1 - ratio(F.col("m"), F.col("n") * F.col("c") + 1))
    grade = F.when(score > 0.9, "A").when(score > 0.8, "B").otherwise("C")
    return stats.select(
        file_col,
        score.alias("score"),
        grade.alias("grade"),
        F.lit(5).cast("int").alias("passed_checks"),
        F.when(F.col("m") > 0, 1).otherwise(0).cast("int").alias("failed_checks"),
    )


def quality_issues(obs: DataFrame, file_col: str = "source_file") -> DataFrame:
    """The basic check: one Missing issue per file with missing targets, before coercion."""
    rows = one_per_obs(obs, [file_col, "target"])
    per_file = rows.groupBy(file_col).agg(F.count_if(is_missing("target")).alias("count"))
    return per_file.filter(F.col("count") > 0).select(
        file_col,
        F.lit("Missing").alias("issue_type"),
        F.lit("target").alias("column_name"),
        F.col("count").cast("bigint").alias("count"),
    )


def quality_summary(obs: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Basic score per file: 100 minus 5 per issue, with Pass or Fail."""
    rows = one_per_obs(obs, [file_col, "target"])
    per_file = rows.groupBy(file_col).agg(
        (F.count_if(is_missing("target")) > 0).cast("bigint").alias("total_issues")
    )
    return per_file.select(
        file_col,
        "total_issues",
        F.greatest(F.lit(0), 100 - 5 * F.col("total_issues")).cast("bigint").alias("score"),
        F.when(F.col("total_issues") == 0, "Pass").otherwise("Fail").alias("status"),
    )


def blended_grade(score):
    return (
        F.when(score >= 0.95, "A+")
        .when(score >= 0.9, "A")
        .when(score >= 0.85, "B+")
        .when(score >= 0.8, "B")
        .when(score >= 0.75, "C+")
        .when(score >= 0.7, "C")
        .when(score >= 0.6, "D")
        .otherwise("F")
    )


def blended_score(basic: DataFrame, service: DataFrame, file_col: str = "source_file") -> DataFrame:
    """0.4 x basic (0-1 scale) + 0.6 x service score, on an eight-step ladder."""
    joined = basic.select(file_col, (F.col("score") / 100).alias("basic")).join(
        service.select(file_col, F.col("quality_score").alias("service")), file_col
    )
    score = 0.4 * F.col("basic") + 0.6 * F.col("service")
    return joined.select(
        file_col,
        "basic",
        "service",
        score.alias("score"),
        blended_grade(score).alias("grade"),
        F.when(score > 0.7, "Good").otherwise("Needs Review").alias("verdict"),
    )


def history_band(score):
    return (
        F.when(score >= 0.9, "Excellent")
        .when(score >= 0.7, "Good")
        .when(score >= 0.5, "Needs Review")
        .otherwise("Poor")
    )


def file_scores(obs: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Service score per file with its time (latest upload), programme and band."""
    stats = file_statistics(obs, file_col)
    scored = service_score(stats, file_col)
    meta = obs.groupBy(file_col).agg(
        F.max("uploaded_at").alias("scored_at"), F.min("programme_id").alias("programme_id")
    )
    return scored.join(meta, file_col).withColumn("band", history_band(F.col("quality_score")))


def latest_results(scores: DataFrame, n: int = 50, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Per programme, the n newest file results (ties by file name)."""
    w = Window.partitionBy(*by).orderBy(F.col("scored_at").desc(), F.col("source_file").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        *by, "rank", "source_file", "scored_at", "quality_score", "quality_grade", "band"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: type, non-null, null and exact distinct value counts.

    Cells are unpivoted to (ordinal, value) and reduced in two steps, so each distinct
    value crosses the shuffle once and no multi-distinct expansion is needed.
    """
    fields = df.schema.fields
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ordinal"), F.col(f"`{f.name}`").cast("string").alias("value"))
                    for i, f in enumerate(fields, start=1)
                ]
            )
        ).alias("cell")
    ).select("cell.ordinal", "cell.value")
    per_value = cells.groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("ordinal").agg(
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)).alias("non_null"),
        F.sum("_n").alias("_rows"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(fields, start=1)],
        "ordinal int, column_name string, data_type string",
    )
    out = names.join(per_column, "ordinal", "left")
    return out.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        "column_name",
        "data_type",
        F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.col("_rows") - F.col("non_null"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )
