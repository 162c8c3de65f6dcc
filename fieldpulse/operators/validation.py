"""Entry rules for stored records: each rule has a name; a record breaking any rule is
rejected with the list of broken rule names, in rule order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.values import strip


def blank(c: str):
    """Null, or empty after removing white space at both ends."""
    return F.col(c).isNull() | (strip(c) == "")


# Rules per table: (rule name, predicate that breaks the rule), in reporting order.
RULES = {
    "three_w": (
        ("missing_organisation", lambda: blank("organisation")),
        ("missing_sector", lambda: blank("sector")),
        ("missing_activity", lambda: blank("activity")),
        ("missing_admin1", lambda: blank("admin1")),
        ("negative_targeted", lambda: F.coalesce(F.col("beneficiaries_targeted") < 0, F.lit(False))),
        ("negative_reached", lambda: F.coalesce(F.col("beneficiaries_reached") < 0, F.lit(False))),
    ),
    "budget_lines": (
        ("missing_programme", lambda: blank("programme_name")),
        ("missing_line", lambda: blank("budget_line")),
        ("nonpositive_budget", lambda: F.coalesce(F.col("total_budget") <= 0, F.lit(True))),
    ),
    "expenditure": (("nonpositive_amount", lambda: F.coalesce(F.col("amount") <= 0, F.lit(True))),),
    "logframe_entries": (("missing_description", lambda: blank("description")),),
}


def with_violations(name: str, df: DataFrame) -> DataFrame:
    """The table with a ``violations`` array of broken rule names."""
    checks = [F.when(pred(), F.lit(rule)) for rule, pred in RULES[name]]
    return df.withColumn("violations", F.array_compact(F.array(*checks)))


def split_records(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = with_violations(name, df)
    accepted = checked.filter(F.size("violations") == 0).drop("violations")
    rejected = checked.filter(F.size("violations") > 0)
    return accepted, rejected


def rejected_summary(name: str, rejected: DataFrame) -> DataFrame:
    return rejected.select(F.lit(name).alias("table_name"), F.col("id").alias("record_id"), "violations")
