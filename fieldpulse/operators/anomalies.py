"""Indicator rows far outside what is usual for the same indicator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.values import null_if_missing, parse_numeral, ratio, strip
from fieldpulse.operators.indicators import one_per_obs
from fieldpulse.sources.tables import numbered


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """The quantiles named in ``shares`` for each group, interpolated linearly between neighbours.

    All rows are sorted by group and value across tasks, so a group may be of any size. A quantile
    is then read at its place in that order. Values must not be null.
    """
    placed = numbered(rows.select(group, value), [group, value], "_at")
    sizes = placed.groupBy(group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    place = lambda share: (F.col("_rows") - 1) * F.lit(share)
    ends = F.array(*[
        F.struct(F.lit(name).alias("name"), (place(share) - F.floor(place(share))).alias("beyond"),
                 F.lit(end).alias("end"), (F.col("_first") + rounded(place(share))).alias("_at"))
        for name, share in shares.items() for end, rounded in (("low", F.floor), ("high", F.ceil))
    ])
    found = sizes.select(F.inline(ends)).join(placed, "_at")
    pick = lambda name, column, end: F.max(F.when((F.col("name") == name) & (F.col("end") == end), F.col(column)))
    low = lambda name: pick(name, value, "low")
    between = lambda name: low(name) + (pick(name, value, "high") - low(name)) * pick(name, "beyond", "low")
    return found.groupBy(group).agg(*[between(name).alias(name) for name in shares])


def indicator_anomalies(obs: DataFrame, fences: float = 1.5, quartiles: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """Rows whose achieved part of the target is more than ``fences`` quartile distances outside the quartiles.

    Rows of one indicator are compared over all programmes; white space around its name and case
    don't count. Rows without a name, a readable result or a target above 0 take no part.
    """
    rows = one_per_obs(obs, ["programme_id", "indicator_name", "target", "achieved"]).select(
        "obs_id", "programme_id", null_if_missing("indicator_name").alias("indicator_name"),
        *[parse_numeral(null_if_missing(c)).alias(c) for c in ("target", "achieved")],
    )
    rated = rows.filter("indicator_name is not null and achieved is not null and target > 0").select(
        "obs_id", "programme_id", "indicator_name", F.lower(strip("indicator_name")).alias("_indicator"),
        ratio(F.col("achieved"), F.col("target")).alias("rate"),
    )
    usual = exact_quantiles(rated, "_indicator", "rate", dict(zip(("q1", "q3"), quartiles, strict=True)))
    reach = (F.col("q3") - F.col("q1")) * fences
    direction = F.when(F.col("rate") < F.col("q1") - reach, "low").when(F.col("rate") > F.col("q3") + reach, "high")
    compared = rated.join(usual, "_indicator").withColumn("direction", direction)
    return compared.filter("direction is not null").drop("_indicator")
