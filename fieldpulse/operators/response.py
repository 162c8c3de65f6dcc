"""Who works where, against results and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.periods import calendar_quarter, quarter_name, quarter_number
from fieldpulse.functions.values import is_missing, strip, sum_or_zero
from fieldpulse.operators.indicators import one_per_obs, rollup_rows, with_achievement


def presence_change(three_w: DataFrame) -> DataFrame:
    """Which organisations arrived in, stayed in, returned to or left each place, quarter by quarter.

    An organisation that isn't present in the quarter after one in which it was has left then, if
    the table reaches as far. Rows without an organisation, a place or a readable quarter don't count.
    """
    rows = three_w.select(
        "organisation", "admin1", "activity", "beneficiaries_reached", quarter_number(calendar_quarter("reporting_period")).alias("_number")
    ).dropna(subset=["organisation", "admin1", "_number"])
    present = rows.groupBy("organisation", "admin1", "_number").agg(
        F.count("activity").alias("activities"), sum_or_zero("beneficiaries_reached").alias("people_reached")
    )
    latest = rows.agg(F.max("_number").alias("n")).first()["n"] or 0
    in_time = Window.partitionBy("organisation", "admin1").orderBy("_number")
    since = F.col("_number") - F.lag("_number").over(in_time)
    change = F.when(since.isNull(), "arrived").when(since == 1, "stayed").otherwise("returned")
    ends = F.coalesce(F.lead("_number").over(in_time) > F.col("_number") + 1, F.lit(True)) & (F.col("_number") < latest)
    told = present.withColumns({"change": change, "_ends": ends})
    none = F.lit(0).cast("long")
    left = told.filter("_ends").withColumns({"_number": F.col("_number") + 1, "change": F.lit("left"), "activities": none, "people_reached": none})
    return told.unionByName(left).select(
        "organisation", "admin1", quarter_name("_number").alias("quarter"), "change", "activities", "people_reached"
    )


def response_gaps(obs: DataFrame, three_w: DataFrame) -> DataFrame:
    """Indicator results beside the activities in the same place and sector.

    ``priority`` marks where results are off track and fewer than two organisations work. Names are
    compared and given without case and white space around them; rows without either are left out.
    """
    def keyed(rows: DataFrame, place: str) -> DataFrame:
        for name, column in (("place", place), ("_sector", "sector")):
            rows = rows.filter(~is_missing(column)).withColumn(name, F.lower(strip(column))).filter(F.col(name) != "")
        return rows.drop("sector").withColumnRenamed("_sector", "sector")

    key = ["place", "sector"]
    results = rollup_rows(with_achievement(keyed(one_per_obs(obs, ["location", "sector", "target", "achieved"]), "location")), [], key, False, True)
    working = keyed(three_w, "admin1").groupBy(*key).agg(
        F.count_distinct("organisation").alias("organisations"), F.count("activity").alias("activities"),
        sum_or_zero("beneficiaries_reached").alias("people_reached"),
    )
    counts = ["organisations", "activities", "people_reached"]
    priority = F.coalesce(F.col("status") == "Off Track", F.lit(False)) & (F.col("organisations") < 2)
    return results.join(working, key, "full").fillna(0, counts).select(
        *key, "total_target", "total_achieved", "pct_achievement", "status", *counts, priority.alias("priority")
    )
