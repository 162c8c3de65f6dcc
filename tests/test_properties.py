"""Laws that hold whatever the data: totals agree, counts add up, layout does not matter."""

from pyspark.sql import functions as F
from fieldpulse.operators import indicators as ind
from fieldpulse.operators import reporting as rp
from tests.support import duck, rows_of


def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def test_status_counts_add_up(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/indicator_obs.parquet")
    o = ind.overall_summary(obs)
    assert o.filter(F.col("met") + F.col("on_track") + F.col("off_track") != F.col("total_indicators")).count() == 0
    shares = ind.status_distribution(obs).groupBy("programme_id").agg(F.sum("share").alias("s"))
    assert shares.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_trend_sums_to_period_totals_minus_missing_sectors(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/indicator_obs.parquet")
    trend = ind.sector_period_trend(obs).groupBy("programme_id", "reporting_period").agg(
        F.sum("total_target").alias("t")
    )
    named = obs.filter(F.col("sector").isNotNull() & ~F.col("sector").isin("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"))
    period = ind.period_summary(named).select("programme_id", "reporting_period", F.col("total_target").alias("t"))
    assert _rows(trend) == _rows(period)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/indicator_obs.parquet")
    shuffled = obs.repartition(13, "row_no").sortWithinPartitions(F.rand(3))
    for fn in (ind.sector_summary, ind.top_performers, ind.grouping_sets_summary, rp.programme_content):
        assert _rows(fn(obs)) == _rows(fn(shuffled))


def test_report_figures_match_statement(spark, sf001):
    got = rp.programme_content(spark.read.parquet(f"{sf001}/indicator_obs.parquet")).drop("brief")
    want = duck(sf001).sql(rp.REPORT_FIGURES_SQL).df()
    assert list(want.columns) == got.columns
    want_rows = rows_of(want.astype(object).where(want.notna(), None).to_dict("records"), got.columns)
    assert _rows(got) == want_rows


def test_approximate_counts_stay_within_bounds(spark, sf001):
    from fieldpulse.operators import presence as pres

    three_w = spark.read.parquet(f"{sf001}/three_w.parquet")
    exact = {r["sector"]: r["organisations"] for r in pres.sector_presence(three_w).collect()}
    approx = {r["sector"]: r["organisations"] for r in pres.approx_sector_presence(three_w).collect()}
    assert approx.keys() == exact.keys()
    for sector, n in exact.items():
        if n < 100:
            assert approx[sector] == n
        else:
            assert abs(approx[sector] - n) <= 0.05 * n
