"""Column-role inference: which column of a table plays each indicator role.

Runs over a column catalogue (table_name, ordinal, column_name), so one job covers
every table. Per role, the first column in column order whose lower-cased name holds
one of the role's keywords wins; positional fallbacks apply when none does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Role keywords, in the order roles are reported.
ROLE_KEYWORDS = {
    "indicator_name": ("indicator", "kpi", "metric"),
    "target": ("target", "goal", "plan", "benchmark"),
    "achieved": ("achieved", "actual", "result", "achievement", "completed", "reached"),
    "sector": ("sector", "area", "theme", "programme", "project"),
    "period": ("period", "date", "quarter", "month", "year"),
}


def infer_mapping(catalogue: DataFrame) -> DataFrame:
    """One row per (table_name, role) with the chosen column_name."""
    lowered = F.lower(F.col("column_name"))
    matches = {
        role: F.min_by(
            F.col("column_name"),
            F.when(sum((lowered.contains(k).cast("int") for k in kws), F.lit(0)) > 0, F.col("ordinal")),
        )
        for role, kws in ROLE_KEYWORDS.items()
    }
    # min_by ignores rows whose ordering value is null, so only matching columns compete.
    per_table = catalogue.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("column_name", F.when(F.col("ordinal") == 1, 1)).alias("_c1"),
        F.min_by("column_name", F.when(F.col("ordinal") == 2, 1)).alias("_c2"),
        F.min_by("column_name", F.when(F.col("ordinal") == 3, 1)).alias("_c3"),
        F.min_by("column_name", F.when(F.col("column_name") == "target", F.col("ordinal"))).alias("_exact_target"),
        F.min_by("column_name", F.when(F.col("column_name") == "sector", F.col("ordinal"))).alias("_exact_sector"),
        *[m.alias(f"_{r}") for r, m in matches.items()],
    )
    chosen = {
        "indicator_name": F.coalesce(F.col("_indicator_name"), F.col("_c1")),
        "target": F.coalesce(F.col("_target"), F.col("_exact_target"), F.col("_c2"), F.col("_c1")),
        "achieved": F.coalesce(F.col("_achieved"), F.when(F.col("_n") >= 3, F.col("_c3"))),
        "sector": F.coalesce(F.col("_sector"), F.col("_exact_sector")),
        "period": F.col("_period"),
    }
    # Roles that give no row when nothing matches; sector keeps a row with a null column.
    optional = {"achieved", "period"}
    rows = F.array(
        *[
            F.struct(F.lit(r).alias("role"), c.alias("column_name"), F.lit(r in optional).alias("optional"))
            for r, c in chosen.items()
        ]
    )
    long = per_table.select("table_name", F.explode(rows).alias("m")).select(
        "table_name", "m.role", "m.column_name", "m.optional"
    )
    return long.filter(~(F.col("optional") & F.col("column_name").isNull())).select(
        "table_name", "role", "column_name"
    )
