"""Report content: display rows, per-programme briefs and narrative blocks.

Content for every programme is built in one job; rendering (documents, charts) is left
to the consumer. The only list collected per programme is that of its first ten indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.values import is_missing, null_if_missing
from fieldpulse.operators import indicators as ind
from fieldpulse.operators.risk import with_rule_risk

# Status colours of the performance table (hex RGB).
STATUS_COLOURS = {"Met/Exceeded": "D5F5E3", "On Track": "FEF9E7", "Off Track": "FADBD8"}


def _text_or_nan(c: str):
    return F.when(is_missing(c), F.lit("nan")).otherwise(F.col(c))


# DuckDB statement for the figures of programme_content (every column but the brief),
# over a table set registered as views; used as a test oracle.
REPORT_FIGURES_SQL = r"""
WITH analysed AS (
    SELECT *, achieved - target AS variance,
        CASE WHEN target > 0 THEN CASE WHEN abs((achieved / target * 100) * 10 - round_even((achieved / target * 100) * 10, 0)) = 0.5 AND ((achieved / target * 100) * 2 - ((achieved / target * 100) * 10 - (achieved / target * 100) * 8)) <> 0 THEN ((achieved / target * 100) * 10 + sign((achieved / target * 100) * 2 - ((achieved / target * 100) * 10 - (achieved / target * 100) * 8)) * 0.5) / 10 ELSE round_even((achieved / target * 100) * 10, 0) / 10 END ELSE 0.0 END AS pct_achievement
    FROM (
        SELECT obs_id, programme_id, source_file, row_no, indicator_name, sector, reporting_period, location,
            COALESCE(CASE WHEN regexp_full_match(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(target, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS target, COALESCE(CASE WHEN regexp_full_match(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(achieved, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.0) AS achieved
        FROM (SELECT DISTINCT * FROM indicator_obs)
    )
), rows AS (
    SELECT *, CASE WHEN pct_achievement >= 100 THEN 'Met/Exceeded' WHEN pct_achievement >= 80 THEN 'On Track' ELSE 'Off Track' END AS status,
        CASE WHEN target > 0 THEN achieved / target ELSE 0.0 END AS rate
    FROM analysed
), figures AS (
    SELECT programme_id, CAST(COUNT(*) AS BIGINT) AS indicators,
        CAST(COUNT(*) FILTER (WHERE status = 'Met/Exceeded') AS BIGINT) AS met,
        CAST(COUNT(*) FILTER (WHERE status = 'On Track') AS BIGINT) AS on_track,
        CAST(COUNT(*) FILTER (WHERE status = 'Off Track') AS BIGINT) AS off_track,
        SUM(target) AS total_target, SUM(achieved) AS total_achieved,
        CAST(COUNT(*) FILTER (WHERE rate < 0.5) AS BIGINT) AS high_risk
    FROM rows GROUP BY programme_id
), firsts AS (
    SELECT programme_id, list(CASE WHEN NOT (indicator_name IS NULL OR indicator_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN indicator_name END ORDER BY source_file, row_no, obs_id) AS names
    FROM rows GROUP BY programme_id
)
SELECT programme_id, indicators, met, on_track, off_track, total_target, total_achieved,
    CASE WHEN total_target > 0 THEN round_even((total_achieved / total_target * 100) * 10, 0) / 10 ELSE 0.0 END AS overall_pct,
    high_risk, list_slice(names, 1, 10) AS first_indicators
FROM figures JOIN firsts USING (programme_id)
"""


def report_rows(obs: DataFrame) -> DataFrame:
    """Display rows of the indicator performance table, formatted for print."""
    rows = ind.analysed(obs, keep=["indicator_name", "sector"])
    colour = F.lit(STATUS_COLOURS["Off Track"])
    for status in ("On Track", "Met/Exceeded"):
        colour = F.when(F.col("status") == status, F.lit(STATUS_COLOURS[status])).otherwise(colour)
    return rows.select(
        "obs_id",
        "programme_id",
        _text_or_nan("indicator_name").alias("indicator"),
        _text_or_nan("sector").alias("sector"),
        F.col("target").try_cast("bigint").cast("string").alias("target_text"),
        F.col("achieved").try_cast("bigint").cast("string").alias("achieved_text"),
        F.format_string("%+d", F.rint("variance").try_cast("bigint")).alias("variance_text"),
        F.format_string("%.1f%%", F.col("pct_achievement")).alias("pct_text"),
        "status",
        colour.alias("colour"),
    )


def budget_report_rows(tracked: DataFrame) -> DataFrame:
    """Display rows of the budget table: whole-dollar amounts with thousands separators,
    utilisation with one decimal and '%'."""

    def dollars(c):
        return F.concat(F.lit("$"), F.format_number(F.col(c).cast("double"), 0))

    return tracked.select(
        "id",
        "programme_name",
        "budget_line",
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        "currency",
        dollars("total_budget").alias("budget_text"),
        dollars("spent").alias("spent_text"),
        dollars("variance").alias("variance_text"),
        F.format_string("%.1f%%", F.col("utilisation_pct")).alias("utilisation_text"),
        "status",
    )


def logframe_report_rows(export: DataFrame) -> DataFrame:
    """Framework matrix rows as a report prints them: missing text as '', missing
    target and baseline as 0."""
    text = ("description", "indicator", "means_of_verification", "assumptions", "responsible_party", "timeline")
    return export.withColumns(
        {**{c: F.coalesce(F.col(c), F.lit("")) for c in text}, **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("target", "baseline")}}
    )


def programme_content(obs: DataFrame, first_n: int = 10) -> DataFrame:
    """Per programme: headline figures, high-risk count and the first n indicator names
    in file order (source_file, row_no), with a brief stating them."""
    rows = with_rule_risk(ind.analysed(obs, keep=["indicator_name", "source_file", "row_no"]))
    figures = ind.overall_from_analysed(rows).join(
        rows.groupBy("programme_id").agg(F.count_if(F.col("risk_level") == "High").alias("high_risk")),
        "programme_id",
    )
    w = Window.partitionBy("programme_id").orderBy("source_file", "row_no", "obs_id")
    first = (
        rows.select(
            "programme_id",
            "source_file",
            "row_no",
            "obs_id",
            null_if_missing("indicator_name").alias("name"),
        )
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= first_n)
        .groupBy("programme_id")
        .agg(F.array_sort(F.collect_list(F.struct("_n", "name"))).alias("_first"))
        .select("programme_id", F.transform("_first", lambda s: s["name"]).alias("first_indicators"))
    )
    out = figures.join(first, "programme_id", "left")
    names = F.array_join(
        F.transform("first_indicators", lambda n: F.coalesce(n, F.lit("(unnamed)"))), "; "
    )
    brief = F.format_string(
        "Programme %d: %d indicators, %d met, %d on track, %d off track; %s achieved of %s targeted (%.1f%%). "
        "%d indicators at high risk. First indicators: %s.",
        F.col("programme_id"),
        F.col("total_indicators"),
        F.col("met"),
        F.col("on_track"),
        F.col("off_track"),
        F.format_number(F.col("total_achieved"), 0),
        F.format_number(F.col("total_target"), 0),
        F.col("overall_pct"),
        F.col("high_risk"),
        names,
    )
    return out.select(
        "programme_id",
        F.col("total_indicators").alias("indicators"),
        "met",
        "on_track",
        "off_track",
        "total_target",
        "total_achieved",
        "overall_pct",
        "high_risk",
        "first_indicators",
        brief.alias("brief"),
    )


def report_briefs(obs: DataFrame, logframes: DataFrame, guidance: DataFrame | None = None, first_n: int = 10) -> DataFrame:
    """What a report writer needs to know of each programme, as rows of text.

    One row each for the headline figures with the first indicators, the programme's name
    and donor, and the risk counts, and one for every sector. ``guidance`` (donor, guidance)
    adds a row with the donor's writing guidance where it has one.
    """
    # Name and donor come from one framework: the first by name, then donor, nulls last.
    absent = lambda c: F.col(c).isNull().alias(f"no_{c}")
    first = F.min(F.struct(absent("programme_name"), "programme_name", absent("donor"), "donor")).alias("f")
    frames = logframes.filter(F.col("programme_id").isNotNull()).groupBy("programme_id").agg(first)
    frames = frames.select("programme_id", "f.programme_name", "f.donor")
    risks = with_rule_risk(ind.analysed(obs)).groupBy("programme_id", "risk_level").count()
    percent = F.coalesce(F.format_string("%.1f%%", "pct_achievement"), F.lit("n/a"))
    parts = [
        (programme_content(obs, first_n), "figures", F.lit(""), F.col("brief")),
        (frames, "programme", F.lit(""), F.concat_ws(", ", "programme_name", "donor")),
        (risks, "risk", F.col("risk_level"), F.format_string("%s: %d", "risk_level", "count")),
        (ind.sector_summary(obs), "sector", F.col("sector"), F.format_string("%s: %s, %s", "sector", percent, "status")),
    ]
    if guidance is not None:
        parts.append((frames.join(guidance, "donor"), "guidance", F.col("donor"), F.col("guidance")))
    rows = [df.select("programme_id", F.lit(section).alias("section"), item.alias("item"), text.alias("text")) for df, section, item, text in parts]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def narrative_blocks(texts: DataFrame) -> DataFrame:
    """Ordered heading and paragraph blocks of each narrative, blank lines dropped."""
    lines = texts.filter(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line")
    )
    trimmed = F.regexp_replace(F.col("line"), r"(?U)^\s+|\s+$", "")
    heading = F.col("line").startswith("##")
    return lines.filter(F.length(trimmed) > 0).select(
        "doc_id",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.when(heading, "heading").otherwise("paragraph").alias("kind"),
        F.when(
            heading, F.regexp_replace(F.regexp_replace(F.col("line"), "#", ""), r"(?U)^\s+|\s+$", "")
        ).otherwise(trimmed).alias("text"),
    )


def _member(v, name: str):
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type_of(v):
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def _whole(t):
    return t.rlike("^(BIGINT|INT|SMALLINT|TINYINT)$")


def parse_assessments(replies: DataFrame) -> DataFrame:
    """Model replies parsed into quality assessments (first '{' to last '}' as JSON).

    The body is parsed as a variant; members count only when their JSON type fits
    (a number for the score, text for the grade, whole numbers for the counts, an
    array of text for the recommendations).
    """
    rows = replies.filter(F.col("role") == "assistant")
    text = F.col("text")
    first = F.instr(text, "{")
    from_end = F.locate("}", F.reverse(text))
    last = F.length(text) - from_end + 1
    body = F.when((first > 0) & (from_end > 0) & (last >= first), F.substring(text, first, last - first + 1))
    out = rows.select("conv_id", "turn", F.try_parse_json(body).alias("_v"))
    v = F.col("_v")
    parsed = F.coalesce(_type_of(v).startswith("OBJECT"), F.lit(False))
    score_t, grade_t = _type_of(_member(v, "quality_score")), _type_of(_member(v, "quality_grade"))
    numeric = score_t.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    out = out.withColumn("parsed", parsed)
    cols = {
        "quality_score": F.when(numeric, F.try_variant_get(v, "$.quality_score", "double")),
        "quality_grade": F.when(grade_t == "STRING", F.try_variant_get(v, "$.quality_grade", "string")),
        "passed_checks": F.when(
            _whole(_type_of(_member(v, "passed_checks"))), F.try_variant_get(v, "$.passed_checks", "bigint")
        ),
        "failed_checks": F.when(
            _whole(_type_of(_member(v, "failed_checks"))), F.try_variant_get(v, "$.failed_checks", "bigint")
        ),
        "recommendations": F.when(
            _type_of(_member(v, "recommendations")).isin("ARRAY<STRING>", "ARRAY<VOID>"),
            F.try_variant_get(v, "$.recommendations", "array<string>"),
        ),
    }
    return out.select(
        "conv_id", "turn", "parsed", *[F.when(F.col("parsed"), e).alias(k) for k, e in cols.items()]
    )
