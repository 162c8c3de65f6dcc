"""Forecast of which indicators will be off track when they next report.

A series is one indicator of one programme, quarter by quarter. What is known of it up to a
quarter predicts the status of the next quarter in which it reports, so unlike the risk model of
single rows, the features never hold what is to be predicted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.periods import calendar_quarter, quarter_name, quarter_number
from fieldpulse.functions.values import is_missing, strip
from fieldpulse.operators.indicators import analysed, rollup_rows

SERIES = ("programme_id", "indicator_name")
FEATURES = ("rate", "change", "mean_rate", "off_share", "is_off", "length")
MIN_PAIRS = 10
# Rates above this one say no more about the next quarter.
MOST_RATE = 2.0


def quarterly_series(obs: DataFrame, as_of: str | None = None) -> DataFrame:
    """A row for each series and quarter up to ``as_of`` (like 2025-Q3): result, features and what came next.

    ``off_next`` is 1 if the series is off track in its next quarter with rows, 0 if not, null if
    there is none; ``next_number`` is that quarter.
    """
    rows = analysed(obs, keep=["reporting_period", "indicator_name"]).filter(~is_missing("indicator_name"))
    rows = rows.withColumns({"number": quarter_number(calendar_quarter("reporting_period")), "indicator_name": F.lower(strip(F.col("indicator_name")))})
    rows = rows.filter("number is not null")
    if as_of is not None:
        rows = rows.filter(F.col("number") <= quarter_number(F.lit(as_of)))
    results = rollup_rows(rows, [], [*SERIES, "number"], with_count=False, with_status=True)
    in_time = Window.partitionBy(*SERIES).orderBy("number")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    rate = F.least(F.greatest(F.coalesce(F.col("pct_achievement"), F.lit(0.0)) / 100, F.lit(0.0)), F.lit(MOST_RATE))
    off = F.coalesce(F.col("status") == "Off Track", F.lit(False)).cast("double")
    known = results.withColumns({"rate": rate, "is_off": off})
    return known.withColumns({
        "change": F.coalesce(F.col("rate") - F.lag("rate").over(in_time), F.lit(0.0)),
        "mean_rate": F.avg("rate").over(so_far),
        "off_share": F.avg("is_off").over(so_far),
        "quarters": F.count(F.lit(1)).over(so_far),
        "length": F.log1p(F.count(F.lit(1)).over(so_far)),
        "off_next": F.lead("is_off").over(in_time),
        "next_number": F.lead("number").over(in_time),
    })


def fit(pairs: DataFrame) -> PipelineModel:
    """Logistic regression on the series' quarters that have a next one."""
    regression = LogisticRegression(featuresCol="features", labelCol="off_next", regParam=0.01)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(pairs)


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("risk_score", vector_to_array("probability")[1])


def latest_quarter_errors(pairs: DataFrame) -> DataFrame:
    """Mean squared errors on the latest quarter of a model, and of a constant share, that don't know it.

    One row: quarter, training_pairs, test_pairs, model_error, share_error; the errors are null with
    fewer than ``MIN_PAIRS`` earlier pairs.
    """
    latest = pairs.agg(F.max("next_number").alias("latest")).first()["latest"]
    earlier, last = pairs.filter(F.col("next_number") < latest), pairs.filter(F.col("next_number") == latest)
    known = earlier.agg(F.count(F.lit(1)).alias("pairs"), F.avg("off_next").alias("share")).first()
    enough = known["pairs"] >= MIN_PAIRS
    tested = scored(fit(earlier), last) if enough else last.withColumn("risk_score", F.lit(None).cast("double"))
    error = lambda guess: F.avg((guess - F.col("off_next")) ** 2)
    return tested.agg(
        quarter_name(F.max("next_number")).alias("quarter"), F.lit(known["pairs"]).alias("training_pairs"), F.count(F.lit(1)).alias("test_pairs"),
        error(F.col("risk_score")).alias("model_error"), error(F.lit(known["share"] if enough else None).cast("double")).alias("share_error"),
    )


def forecast(model: PipelineModel, series: DataFrame) -> DataFrame:
    """One row per series: its latest quarter and the probability that its next one is off track."""
    level = F.when(F.col("risk_score") >= 0.7, "High").when(F.col("risk_score") >= 0.4, "Medium").otherwise("Low")
    return scored(model, series.filter("next_number is null")).select(
        *SERIES, quarter_name("number").alias("last_quarter"), F.col("pct_achievement").alias("last_pct"), F.col("status").alias("last_status"),
        "quarters", "risk_score", level.alias("risk_level"),
    )
