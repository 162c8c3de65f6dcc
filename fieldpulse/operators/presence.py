"""Who does what where (3W): presence per place, sector and organisation, and gaps.

Place, sector and organisation texts are exact keys: case and padding make distinct
values and ``''`` is a real place. Null keys belong to no group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.values import sum_or_zero
from fieldpulse.sources.tables import numbered


def in_period(three_w: DataFrame, reporting_period: str | None) -> DataFrame:
    """Rows of one reporting period; ``None`` or ``''`` means every row."""
    if reporting_period in (None, ""):
        return three_w
    return three_w.filter(F.col("reporting_period") == reporting_period)


def location_presence(three_w: DataFrame) -> DataFrame:
    """Per non-null admin1: distinct organisations and sectors, named activities, people reached."""
    out = (
        three_w.filter(F.col("admin1").isNotNull())
        .groupBy("admin1")
        .agg(
            F.count_distinct("organisation").alias("organisations"),
            F.count_distinct("sector").alias("sectors"),
            F.count("activity").alias("activities"),
            sum_or_zero("beneficiaries_reached").alias("people_reached"),
        )
    )
    return out


def coverage_label(orgs):
    return F.when(orgs == 0, "No Coverage").when(orgs == 1, "Single Organisation")


def presence_by_place(three_w: DataFrame) -> DataFrame:
    """Presence per place with its coverage label (null when two or more organisations)."""
    out = location_presence(three_w)
    return out.withColumn("coverage", coverage_label(F.col("organisations")))


def coverage_gaps(three_w: DataFrame) -> DataFrame:
    """Places served by fewer than two organisations, labelled by gap type."""
    out = location_presence(three_w).filter(F.col("organisations") < 2)
    return out.withColumn("gap_type", coverage_label(F.col("organisations")))


def sector_presence(three_w: DataFrame, reporting_period: str | None = None) -> DataFrame:
    """Per sector: distinct organisations, activities, people targeted and reached."""
    rows = in_period(three_w, reporting_period).filter(F.col("sector").isNotNull())
    return rows.groupBy("sector").agg(
        F.count_distinct("organisation").alias("organisations"),
        F.count("activity").alias("activities"),
        sum_or_zero("beneficiaries_targeted").alias("people_targeted"),
        sum_or_zero("beneficiaries_reached").alias("people_reached"),
    )


def approx_sector_presence(
    three_w: DataFrame,
    reporting_period: str | None = None,
    rsd: float = 0.01,
    exact_below: int = 1000,
) -> DataFrame:
    """Sector presence with a HyperLogLog organisation count.

    One aggregate gives the sketch estimate (relative error ``rsd``) with the exact
    activity and people counts. Sectors whose estimate is under ``exact_below`` get an
    exact count from distinct (sector, organisation) pairs of those sectors only, which
    is small by construction; small counts are then exact, large ones stay within the
    sketch error.
    """
    rows = in_period(three_w, reporting_period).filter(F.col("sector").isNotNull())
    approx = rows.groupBy("sector").agg(
        F.approx_count_distinct("organisation", rsd).alias("_estimate"),
        F.count("activity").alias("activities"),
        sum_or_zero("beneficiaries_targeted").alias("people_targeted"),
        sum_or_zero("beneficiaries_reached").alias("people_reached"),
    )
    small = approx.filter(F.col("_estimate") < exact_below).select("sector")
    pairs = (
        rows.filter(F.col("organisation").isNotNull())
        .select("sector", "organisation")
        .join(small, "sector", "left_semi")
        .distinct()
    )
    exact = pairs.groupBy("sector").agg(F.count(F.lit(1)).alias("_exact"))
    out = approx.join(exact, "sector", "left")
    organisations = F.when(
        F.col("_estimate") < exact_below, F.coalesce(F.col("_exact"), F.lit(0))
    ).otherwise(F.col("_estimate"))
    return out.select(
        "sector",
        organisations.cast("bigint").alias("organisations"),
        "activities",
        "people_targeted",
        "people_reached",
    )


def organisation_summary(three_w: DataFrame, reporting_period: str | None = None) -> DataFrame:
    """Per (organisation, type): distinct sectors and places, activities, people reached."""
    rows = in_period(three_w, reporting_period).filter(
        F.col("organisation").isNotNull() & F.col("organisation_type").isNotNull()
    )
    return rows.groupBy("organisation", "organisation_type").agg(
        F.count_distinct("sector").alias("sectors"),
        F.count_distinct("admin1").alias("locations"),
        F.count("activity").alias("activities"),
        sum_or_zero("beneficiaries_reached").alias("people_reached"),
    )


def presence_kpis(three_w: DataFrame, reporting_period: str | None = None) -> DataFrame:
    """One headline row: distinct organisations, sectors and places; people reached."""
    rows = in_period(three_w, reporting_period)
    return rows.agg(
        F.count_distinct("organisation").alias("organisations"),
        F.count_distinct("sector").alias("sectors"),
        F.count_distinct("admin1").alias("locations"),
        sum_or_zero("beneficiaries_reached").alias("people_reached"),
    )


def reporting_periods(three_w: DataFrame) -> DataFrame:
    """Distinct non-empty reporting periods, numbered in descending code-point order."""
    periods = (
        three_w.select("reporting_period")
        .filter(F.col("reporting_period").isNotNull() & (F.col("reporting_period") != ""))
        .distinct()
    )
    listed = numbered(periods, (F.col("reporting_period").desc(),))
    return listed.select(F.col("position").cast("int").alias("position"), "reporting_period")


IMPORT_COLUMNS = (
    "id",
    "organisation",
    "sector",
    "activity",
    "admin1",
    "beneficiaries_targeted",
    "beneficiaries_reached",
    "reporting_period",
    "status",
    "organisation_type",
)


def split_import(submitted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submitted 3W rows into accepted rows (with defaults) and rejected rows.

    A row is rejected when organisation, sector or activity is null; the rejected
    table names the missing fields.
    """
    complete = (
        F.col("organisation").isNotNull() & F.col("sector").isNotNull() & F.col("activity").isNotNull()
    )
    accepted = submitted.filter(complete).select(
        "id",
        "organisation",
        "sector",
        "activity",
        F.coalesce(F.col("admin1"), F.lit("")).alias("admin1"),
        F.coalesce(F.col("beneficiaries_targeted"), F.lit(0).cast("bigint")).alias(
            "beneficiaries_targeted"
        ),
        F.coalesce(F.col("beneficiaries_reached"), F.lit(0).cast("bigint")).alias(
            "beneficiaries_reached"
        ),
        F.coalesce(F.col("reporting_period"), F.lit("")).alias("reporting_period"),
        F.lit("Active").alias("status"),
        F.lit(None).cast("string").alias("organisation_type"),
    )
    missing = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNull(), F.lit(c))
                for c in ("organisation", "sector", "activity")
            ]
        )
    )
    rejected = submitted.filter(~complete).withColumn("missing_fields", missing)
    return accepted, rejected
