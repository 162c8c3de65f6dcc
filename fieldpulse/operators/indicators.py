"""Indicator achievement and its roll-ups.

Input is landed indicator rows: ``obs_id``, ``programme_id`` and the cell texts
``indicator_name``, ``sector``, ``target``, ``achieved``, ``reporting_period``,
``location`` (plus ``source_file`` and ``row_no`` for file-order views). Re-delivered
copies share an ``obs_id`` and are identical, so every operator first keeps one row
per ``obs_id``, after projecting only the columns it needs, which keeps that shuffle
narrow.

Percentages of single rows are rounded from the exact double; percentages of groups
round the double ``x*10``. Both are in :mod:`fieldpulse.functions.values`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.values import (
    achievement_status,
    group_status,
    is_missing,
    null_if_missing,
    num,
    ratio,
    round_agg,
    round_row,
)

STATUSES = ("Met/Exceeded", "On Track", "Off Track")


def one_per_obs(obs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the needed columns, then keep one row per ``obs_id``.

    Copies that share an ``obs_id`` are equal in every column, so a whole-row
    ``distinct`` over the projection is the same as keeping one row per id; it plans as
    a hash aggregate with a map-side partial step instead of a sort-based ``first``.
    """
    cols = ["obs_id"] + [c for c in columns if c != "obs_id"]
    return obs.select(*cols).distinct()


def with_achievement(rows: DataFrame) -> DataFrame:
    """Add coerced measures, variance, percent achievement and status to text rows."""
    t = num("target")
    a = num("achieved")
    return (
        rows.withColumns({"target": t, "achieved": a})
        .withColumns(
            {
                "variance": F.col("achieved") - F.col("target"),
                "pct_achievement": F.when(
                    F.col("target") > 0,
                    round_row(ratio(F.col("achieved"), F.col("target")) * 100),
                ).otherwise(F.lit(0.0)),
            }
        )
        .withColumn("status", achievement_status(F.col("pct_achievement")))
    )


def analysed(obs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One analysed row per ``obs_id`` with the extra landed columns in ``keep``."""
    base = ["obs_id", "programme_id", "target", "achieved"]
    rows = one_per_obs(obs, list(dict.fromkeys(base + list(keep))))
    return with_achievement(rows)


ACHIEVEMENT_COLUMNS = (
    "obs_id",
    "programme_id",
    "target",
    "achieved",
    "variance",
    "pct_achievement",
    "status",
)


def achievement(obs: DataFrame) -> DataFrame:
    """Per indicator row: coerced measures, variance, percent achievement, status."""
    return analysed(obs).select(*ACHIEVEMENT_COLUMNS)


def off_track(obs: DataFrame) -> DataFrame:
    """The analysed rows whose status is Off Track."""
    return achievement(obs).filter(F.col("status") == "Off Track")


def _group_pct(total_target, total_achieved):
    return F.when(total_target != 0, round_agg(ratio(total_achieved, total_target) * 100))


def rollup_rows(
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    with_count: bool,
    with_status: bool,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Group analysed rows (one per obs_id, coerced measures) by ``by`` and ``keys``.

    Rows whose key cell is missing belong to no group; a null key counts as missing.
    With ``keep_null_keys`` they form one group per key with the key null instead.
    """
    for k in keys:
        if keep_null_keys:
            rows = rows.withColumn(k, F.when(~is_missing(k), F.col(k)))
        else:
            rows = rows.filter(~is_missing(k))
    aggs = [
        F.sum("target").alias("total_target"),
        F.sum("achieved").alias("total_achieved"),
    ]
    if with_count:
        aggs.append(F.count_if(~is_missing("indicator_name")).alias("indicators"))
    out = rows.groupBy(*by, *keys).agg(*aggs)
    out = out.withColumn("pct_achievement", _group_pct(F.col("total_target"), F.col("total_achieved")))
    if with_status:
        out = out.withColumn(
            "status",
            group_status(F.col("total_target"), F.col("total_achieved"), F.col("pct_achievement")),
        )
    return out


def _rollup(
    obs: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    with_count: bool,
    with_status: bool,
    keep_null_keys: bool = False,
) -> DataFrame:
    needed = list(by) + list(keys) + ["target", "achieved"] + (["indicator_name"] if with_count else [])
    rows = with_achievement(one_per_obs(obs, needed))
    return rollup_rows(rows, keys, by, with_count, with_status, keep_null_keys)


SECTOR_COLUMNS = ("sector", "total_target", "total_achieved", "indicators", "pct_achievement", "status")
PERIOD_COLUMNS = ("reporting_period", "total_target", "total_achieved", "pct_achievement")
LOCATION_COLUMNS = ("location", "total_target", "total_achieved", "indicators", "pct_achievement")
PERFORMER_COLUMNS = ("rank", "obs_id", "indicator_name", "sector", "pct_achievement", "status")


def summaries_from_rows(rows: DataFrame, by: Sequence[str] = ("programme_id",)) -> dict[str, DataFrame]:
    """Sector, period, location and overall summaries and top and bottom three
    performers from analysed rows that carry sector, reporting_period, location and
    indicator_name with missing cells as null."""
    pct = F.col("pct_achievement")
    return {
        "sector_summary": rollup_rows(rows, ["sector"], by, True, True).select(*by, *SECTOR_COLUMNS),
        "period_summary": rollup_rows(rows, ["reporting_period"], by, False, False).select(*by, *PERIOD_COLUMNS),
        "location_summary": rollup_rows(rows, ["location"], by, True, False).select(*by, *LOCATION_COLUMNS),
        "overall_summary": overall_from_analysed(rows, by),
        "top_performers": _ranked(rows, by, [pct.desc(), F.col("obs_id").asc()], 3).select(*by, *PERFORMER_COLUMNS),
        "bottom_performers": _ranked(rows, by, [pct.asc(), F.col("obs_id").asc()], 3).select(*by, *PERFORMER_COLUMNS),
    }


def sector_summary(
    obs: DataFrame, by: Sequence[str] = ("programme_id",), keep_null_keys: bool = False
) -> DataFrame:
    """Per sector: totals, named-indicator count, percent as a ratio of sums, status."""
    return _rollup(obs, ["sector"], by, with_count=True, with_status=True, keep_null_keys=keep_null_keys).select(
        *by, "sector", "total_target", "total_achieved", "indicators", "pct_achievement", "status"
    )


def period_summary(
    obs: DataFrame, by: Sequence[str] = ("programme_id",), keep_null_keys: bool = False
) -> DataFrame:
    """Per reporting period (exact text): totals and percent."""
    return _rollup(obs, ["reporting_period"], by, False, False, keep_null_keys).select(
        *by, "reporting_period", "total_target", "total_achieved", "pct_achievement"
    )


def location_summary(
    obs: DataFrame, by: Sequence[str] = ("programme_id",), keep_null_keys: bool = False
) -> DataFrame:
    """Per location (exact text): totals, named-indicator count and percent."""
    return _rollup(obs, ["location"], by, True, False, keep_null_keys).select(
        *by, "location", "total_target", "total_achieved", "indicators", "pct_achievement"
    )


def sector_period_trend(obs: DataFrame, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Per reporting period and sector: totals and percent, for trend charts."""
    return _rollup(
        obs, ["reporting_period", "sector"], by, with_count=False, with_status=False
    ).select(*by, "reporting_period", "sector", "total_target", "total_achieved", "pct_achievement")


def overall_from_analysed(rows: DataFrame, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    tt, ta = F.col("total_target"), F.col("total_achieved")
    return (
        rows.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("total_indicators"),
            F.count_if(F.col("status") == "Met/Exceeded").alias("met"),
            F.count_if(F.col("status") == "On Track").alias("on_track"),
            F.count_if(F.col("status") == "Off Track").alias("off_track"),
            F.sum("target").alias("total_target"),
            F.sum("achieved").alias("total_achieved"),
        )
        .withColumn(
            "overall_pct",
            F.when(tt > 0, round_agg(ratio(ta, tt) * 100)).otherwise(F.lit(0.0)),
        )
    )


def overall_summary(obs: DataFrame, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Per programme: row count, count per status, both totals and overall percent."""
    return overall_from_analysed(analysed(obs, keep=list(by)), by)


def status_distribution(obs: DataFrame, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Count and share of each status per programme, zeros included."""
    summary = overall_summary(obs, by)
    long = summary.select(
        *by,
        "total_indicators",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("status"), F.col(c).alias("indicators"))
                    for s, c in zip(STATUSES, ("met", "on_track", "off_track"))
                ]
            )
        ).alias("s"),
    )
    return long.select(
        *by,
        F.col("s.status").alias("status"),
        F.col("s.indicators").alias("indicators"),
        ratio(F.col("s.indicators"), F.col("total_indicators")).alias("share"),
    )


def _ranked(rows: DataFrame, partition: Sequence[str], order, n: int) -> DataFrame:
    # row_number with a rank filter plans as a WindowGroupLimit, so each map task keeps
    # only n rows per group before the exchange; a hot programme stays small.
    w = Window.partitionBy(*partition).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def _performers(obs: DataFrame, n: int, descending: bool, by: Sequence[str]) -> DataFrame:
    rows = analysed(obs, keep=list(by) + ["indicator_name", "sector"]).withColumns(
        {"indicator_name": null_if_missing("indicator_name"), "sector": null_if_missing("sector")}
    )
    pct = F.col("pct_achievement")
    order = [pct.desc() if descending else pct.asc(), F.col("obs_id").asc()]
    return _ranked(rows, by, order, n).select(
        *by, "rank", "obs_id", "indicator_name", "sector", "pct_achievement", "status"
    )


def top_performers(obs: DataFrame, n: int = 3, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Per programme, the n rows with the highest rounded percent; ties by obs_id."""
    return _performers(obs, n, True, by)


def bottom_performers(obs: DataFrame, n: int = 3, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Per programme, the n rows with the lowest rounded percent; zero targets included."""
    return _performers(obs, n, False, by)


def grouping_sets_summary(obs: DataFrame, by: Sequence[str] = ("programme_id",)) -> DataFrame:
    """Sector, period, location and period-sector roll-ups in one aggregate.

    Missing keys become null before a single ``GROUPING SETS`` aggregate; groups whose
    grouped key is null are the rows that belong to no group and are dropped after it.
    """
    rows = with_achievement(
        one_per_obs(
            obs,
            list(by) + ["sector", "reporting_period", "location", "indicator_name", "target", "achieved"],
        )
    ).withColumns(
        {
            "sector": null_if_missing("sector"),
            "reporting_period": null_if_missing("reporting_period"),
            "location": null_if_missing("location"),
            "named": (~is_missing("indicator_name")).cast("int"),
        }
    )
    by_cols = [F.col(c) for c in by]
    sets = [
        by_cols + [F.col("sector")],
        by_cols + [F.col("reporting_period")],
        by_cols + [F.col("location")],
        by_cols + [F.col("reporting_period"), F.col("sector")],
    ]
    agg = rows.groupingSets(sets, *by, "sector", "reporting_period", "location").agg(
        F.grouping("sector").alias("g_sector"),
        F.grouping("reporting_period").alias("g_period"),
        F.grouping("location").alias("g_location"),
        F.sum("target").alias("total_target"),
        F.sum("achieved").alias("total_achieved"),
        F.sum("named").alias("named"),
    )
    # grouping(c) is 1 where c is rolled up in that set, 0 where it is a key.
    g_sector, g_period, g_location = (F.col(c) == 0 for c in ("g_sector", "g_period", "g_location"))
    grouping = (
        F.when(g_sector & g_period, "period_sector")
        .when(g_sector, "sector")
        .when(g_period, "period")
        .when(g_location, "location")
    )
    keys_present = (
        F.when(g_sector, F.col("sector").isNotNull()).otherwise(True)
        & F.when(g_period, F.col("reporting_period").isNotNull()).otherwise(True)
        & F.when(g_location, F.col("location").isNotNull()).otherwise(True)
    )
    out = agg.filter(keys_present).withColumn("grouping", grouping)
    out = out.withColumn("pct_achievement", _group_pct(F.col("total_target"), F.col("total_achieved")))
    return out.select(
        "grouping",
        *by,
        "sector",
        "reporting_period",
        "location",
        "total_target",
        "total_achieved",
        F.when(F.col("grouping").isin("sector", "location"), F.col("named").cast("long")).alias(
            "indicators"
        ),
        "pct_achievement",
        F.when(
            F.col("grouping") == "sector",
            group_status(F.col("total_target"), F.col("total_achieved"), F.col("pct_achievement")),
        ).alias("status"),
    )


def preview(obs: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of every uploaded file by (row_no, obs_id), as landed text."""
    rows = one_per_obs(
        obs, ["source_file", "row_no", "indicator_name", "sector", "target", "achieved"]
    )
    return _ranked(rows, ["source_file"], [F.col("row_no"), F.col("obs_id")], n).select(
        "source_file", "row_no", "obs_id", "indicator_name", "sector", "target", "achieved"
    )
