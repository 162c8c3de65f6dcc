"""Open-data catalogue dumps: package summaries, search, resource manifests, imports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.rules import LOADABLE_FORMATS
from fieldpulse.functions.values import num


def catalog_datasets(packages: DataFrame) -> DataFrame:
    """One row per package with its organisation title and resource count."""
    return packages.select(
        "id",
        "name",
        "title",
        F.col("organization.title").alias("organisation"),
        "metadata_modified",
        F.when(F.col("resources").isNull(), 0).otherwise(F.size("resources")).cast("int").alias("num_resources"),
    )


def catalog_search(
    packages: DataFrame, query: str = "health facilities", country: str | None = "KEN", rows: int = 10
) -> DataFrame:
    """Best matches first: terms found in title and name, optional ISO3 group filter."""
    found = packages
    if country:
        code = country.lower()
        found = found.filter(F.exists("groups", lambda g: g["name"] == F.lit(code)))
    terms = sorted({t for t in query.lower().split()})
    haystack = F.concat(F.lower(F.coalesce(F.col("title"), F.lit(""))), F.lit(" "), F.lower(F.col("name")))
    if terms == ["*"] or not terms:
        score = F.lit(1)
    else:
        score = sum((F.when(F.coalesce(haystack.contains(t), F.lit(False)), 1).otherwise(0) for t in terms), F.lit(0))
    scored = found.select("id", "name", "title", "metadata_modified", score.cast("int").alias("score"))
    scored = scored.filter(F.col("score") > 0)
    order = [F.col("score").desc(), F.col("metadata_modified").desc_nulls_last(), F.col("id").asc()]
    from pyspark.sql import Window

    top = scored.orderBy(*order).limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "name", "title", "score"
    )


def catalog_resources(packages: DataFrame) -> DataFrame:
    """One row per resource of every package, marked loadable when its format is a table."""
    res = packages.select(
        F.col("id").alias("package_id"),
        F.col("name").alias("package_name"),
        F.col("title").alias("package_title"),
        F.col("organization.title").alias("organisation"),
        F.explode("resources").alias("r"),
    )
    return res.select(
        "package_id",
        "package_name",
        "package_title",
        "organisation",
        F.col("r.id").alias("resource_id"),
        F.col("r.name").alias("resource_name"),
        F.col("r.format").alias("format"),
        F.col("r.url").alias("url"),
        F.coalesce(F.col("r.size"), F.lit(0).cast("bigint")).alias("size"),
        F.col("r.last_modified").alias("last_modified"),
        F.coalesce(F.upper(F.col("r.format")).isin(*LOADABLE_FORMATS), F.lit(False)).alias("loadable"),
    )


def external_to_indicators(
    rows: DataFrame, indicator_col: str, value_col: str, sector: str, period_col: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """A downloaded table as indicator rows: name as text, the given sector, target 0,
    coerced value as achieved, the period column or 'HDX Import', source 'HDX'. Columns
    named in ``keep`` come first, unchanged."""
    value = F.col(value_col)
    achieved = num(value.cast("string"))
    period = F.coalesce(F.col(period_col).cast("string"), F.lit("HDX Import")) if period_col else F.lit("HDX Import")
    return rows.select(
        *keep,
        F.col(indicator_col).cast("string").alias("indicator_name"),
        F.lit(sector).alias("sector"),
        F.lit(0.0).alias("target"),
        achieved.alias("achieved"),
        period.alias("reporting_period"),
        F.lit("HDX").alias("data_source"),
    )
