"""Personal-data screening of tables: column names, cell values and verdicts.

Column-name rules run over a column catalogue (table, ordinal, column) derived from the
tables' schemas. Cell-value rules run one aggregate per table: one ``count_if`` per
string column, over every row, of cells one of whose words is a keyword.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldpulse.functions.rules import PII_ADVICE, PII_KEYWORDS, pii_risk

# Words are maximal runs of Unicode word characters (letters, digits, marks, '_').
_NON_WORD = r"(?U)\W+"


def column_catalogue(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per top-level column: table_name, ordinal (from 1), column_name, data_type."""
    rows = [
        (t, i, f.name, f.dataType.simpleString())
        for t, df in tables.items()
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string"
    )


def normalised_name(c):
    return F.translate(F.lower(c), " -", "__")


def first_keyword(name_col):
    """The first keyword, in list order, that is a substring of the normalised name."""
    out = F.lit(None).cast("string")
    for k in reversed(PII_KEYWORDS):
        out = F.when(name_col.contains(k), F.lit(k)).otherwise(out)
    return out


def keyword_risk(keyword_col, default: str | None = None):
    out = F.lit(default).cast("string") if default else F.lit("Low")
    levels = {}
    for k in PII_KEYWORDS:
        levels.setdefault(pii_risk(k), []).append(k)
    expr = F.when(keyword_col.isin(*levels.get("High", [])), "High").when(
        keyword_col.isin(*levels.get("Medium", [])), "Medium"
    )
    if default:
        return F.when(keyword_col.isNull(), F.lit(default)).otherwise(expr.otherwise("Low"))
    return expr.otherwise(out)


def advice(risk_col):
    return (
        F.when(risk_col == "High", PII_ADVICE["High"])
        .when(risk_col == "Medium", PII_ADVICE["Medium"])
        .otherwise(PII_ADVICE["Low"])
    )


def riskiest_keyword(name_col):
    """The keyword of highest risk that is a substring of the name (list order breaks ties)."""
    ordered = [k for level in ("High", "Medium", "Low") for k in PII_KEYWORDS if pii_risk(k) == level]
    out = F.lit(None).cast("string")
    for k in reversed(ordered):
        out = F.when(name_col.contains(k), F.lit(k)).otherwise(out)
    return out


def pii_columns(catalogue: DataFrame, match: str = "first") -> DataFrame:
    """Columns whose normalised name holds a keyword: matched keyword, risk, advice.

    ``match='first'`` takes the first keyword in list order (so ``national_id`` matches
    ``id`` and is rated Low); ``match='highest_risk'`` takes the riskiest keyword found,
    which is the safer choice for real screening.
    """
    pick = first_keyword if match == "first" else riskiest_keyword
    flagged = catalogue.withColumn(
        "matched_keyword", pick(normalised_name(F.col("column_name")))
    ).filter(F.col("matched_keyword").isNotNull())
    flagged = flagged.withColumn("risk_level", keyword_risk(F.col("matched_keyword")))
    return flagged.select(
        "table_name",
        "column_name",
        "matched_keyword",
        "risk_level",
        advice(F.col("risk_level")).alias("recommendation"),
    )


def holds_keyword(c):
    """True when the cell holds a keyword as a whole word, case ignored.

    A keyword is itself made of word characters, so it occurs as a whole word exactly
    when one of the cell's words equals it; splitting the lower-cased cell into words
    and intersecting with the keyword list avoids a 47-way caseless regex alternation
    tried at every position.
    """
    keywords = F.array(*[F.lit(k) for k in PII_KEYWORDS])
    return F.coalesce(F.arrays_overlap(F.split(F.lower(c), _NON_WORD), keywords), F.lit(False))


def value_matches(name: str, df: DataFrame) -> DataFrame | None:
    """Cells per string column holding a keyword as a whole word, one pass over ``df``."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not strings:
        return None
    counts = df.agg(
        *[F.count_if(holds_keyword(F.col(f"`{c}`"))).alias(f"c{i}") for i, c in enumerate(strings)]
    )
    long = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("matches"))
                    for i, c in enumerate(strings)
                ]
            )
        ).alias("v")
    ).select(F.lit(name).alias("table_name"), "v.column_name", "v.matches")
    return long.filter(F.col("matches") > 0)


def pii_values(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Per string column with at least one matching cell: keyword from the name, count."""
    parts = [p for p in (value_matches(n, df) for n, df in tables.items()) if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    kw = first_keyword(normalised_name(F.col("column_name")))
    return out.select(
        "table_name",
        "column_name",
        F.coalesce(kw, F.lit("value-match")).alias("matched_keyword"),
        keyword_risk(kw, default="Medium").alias("risk_level"),
        F.col("matches").cast("bigint").alias("matches"),
    )


def screening(catalogue: DataFrame, values: DataFrame | None) -> DataFrame:
    """Column-name flags and cell-value flags in one table, tagged by flag_type."""
    names = pii_columns(catalogue).select(
        "table_name",
        "column_name",
        F.lit("column_name").alias("flag_type"),
        "matched_keyword",
        "risk_level",
        F.lit(None).cast("bigint").alias("matches"),
    )
    if values is None:
        return names
    cells = values.select(
        "table_name",
        "column_name",
        F.lit("cell_value").alias("flag_type"),
        "matched_keyword",
        "risk_level",
        "matches",
    )
    return names.unionByName(cells)


def responsibility_summary(
    spark: SparkSession, table_names, flags: DataFrame, consent: Mapping[str, bool] | None = None
) -> DataFrame:
    """Per table: flags by risk and the verdict (Fail on High, else Pass with consent)."""
    consent = consent or {}
    listed = spark.createDataFrame(
        [(t, bool(consent.get(t, False))) for t in table_names], "table_name string, consent boolean"
    )
    counts = flags.groupBy("table_name").agg(
        F.count_if(F.col("risk_level") == "High").alias("high"),
        F.count_if(F.col("risk_level") == "Medium").alias("medium"),
        F.count_if(F.col("risk_level") == "Low").alias("low"),
    )
    out = listed.join(counts, "table_name", "left").fillna(0, ["high", "medium", "low"])
    out = out.withColumn("total", F.col("high") + F.col("medium") + F.col("low"))
    status = (
        F.when(F.col("high") > 0, "Fail").when(F.col("consent"), "Pass").otherwise("Warning")
    )
    return out.select(
        "table_name",
        F.col("high").cast("bigint").alias("high"),
        F.col("medium").cast("bigint").alias("medium"),
        F.col("low").cast("bigint").alias("low"),
        F.col("total").cast("bigint").alias("total"),
        status.alias("status"),
    )
