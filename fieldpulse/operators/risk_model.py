"""The at-risk indicator classifier: MLlib random forest over the six risk features.

The category encoders (alphabetical string indexers that keep unseen values) are
stages of the saved pipeline, so scoring never refits them. Their nominal metadata is
dropped before assembly: the codes are used as ordered numbers, and a categorical
feature with more values than ``maxBins`` would fail the fit.

Note that the label is a threshold on ``achievement_rate``, which is also a feature, so
high accuracy is expected and says nothing about forecasting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpulse.functions.values import round_row
from fieldpulse.operators.indicators import analysed
from fieldpulse.operators.risk import FEATURES, achievement_rate, category_label

MIN_ROWS = 10


def model_input(obs: DataFrame, keep=()) -> DataFrame:
    """Raw model inputs per obs_id: numeric features, category labels, at-risk label.

    Landed columns named in ``keep`` are passed through unchanged.
    """
    rows = analysed(obs, keep=["sector", "location", *keep])
    return rows.select(
        "obs_id",
        "programme_id",
        *[c for c in keep if c != "programme_id"],
        achievement_rate(F.col("target"), F.col("achieved")).alias("achievement_rate"),
        F.col("variance"),
        F.col("target").alias("target_size"),
        F.col("achieved").alias("achieved_abs"),
        category_label("sector").alias("sector_label"),
        category_label("location").alias("location_label"),
        (F.col("status") == "Off Track").cast("double").alias("label"),
    )


def split_flag(test_percent: int = 20):
    """Repeatable train/test split by a hash of obs_id."""
    return F.pmod(F.xxhash64("obs_id"), F.lit(100)) < test_percent


def class_weights(train: DataFrame) -> DataFrame:
    """Weight n / (classes x class size) per row, from a two-row class count."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_class_n"))
    # The window spans the class-count table only (at most two rows).
    everything = Window.partitionBy()
    weights = counts.select(
        "label",
        (F.sum("_class_n").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_class_n"))).alias(
            "weight"
        ),
    )
    return train.join(F.broadcast(weights), "label")


def build_pipeline(seed: int = 42, trees: int = 100, depth: int = 5) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="sector_label", outputCol="_sector_idx", stringOrderType="alphabetAsc", handleInvalid="keep"
            ),
            StringIndexer(
                inputCol="location_label", outputCol="_location_idx", stringOrderType="alphabetAsc", handleInvalid="keep"
            ),
            # Arithmetic drops the nominal attribute metadata of the indexed columns.
            SQLTransformer(
                statement="SELECT *, _sector_idx + 0.0 AS sector_encoded, _location_idx + 0.0 AS location_encoded FROM __THIS__"
            ),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestClassifier(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                numTrees=trees,
                maxDepth=depth,
                seed=seed,
            ),
        ]
    )


def train(obs: DataFrame, model_path: str, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the pipeline; return it with the scored test rows.

    The model inputs are persisted (memory, spilling to disk) for the fit: the row
    check, the two indexers and the forest each pass over them, and without it every
    pass would deduplicate and coerce the landed rows again.
    """
    data = model_input(obs).withColumn("_test", split_flag()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = data.count()
        if total < MIN_ROWS:
            raise ValueError(f"the risk model needs at least {MIN_ROWS} indicator rows, got {total}")
        model = build_pipeline(seed).fit(class_weights(data.filter(~F.col("_test"))))
    finally:
        data.unpersist()
    model.save(model_path)
    return model, held_out_predictions(model, obs)


def held_out_predictions(model: PipelineModel, obs: DataFrame) -> DataFrame:
    """The held-out rows of the split, scored by ``model``."""
    data = model_input(obs).filter(split_flag())
    return model.transform(data)


def training_report(data: DataFrame, scored_test: DataFrame) -> DataFrame:
    """rows_used, train_rows, test_rows and test accuracy in percent (1 decimal).

    The split counts and the test hits go through one aggregate over their union.
    """
    split = data.select(split_flag().alias("_test"), F.lit(None).cast("boolean").alias("_hit"))
    hits = scored_test.select(
        F.lit(None).cast("boolean").alias("_test"), (F.col("prediction") == F.col("label")).alias("_hit")
    )
    out = split.unionByName(hits).agg(
        F.count("_test").alias("rows_used"),
        F.count_if(~F.col("_test")).alias("train_rows"),
        F.count_if(F.col("_test")).alias("test_rows"),
        F.count("_hit").alias("_t"),
        F.count_if(F.col("_hit")).alias("_ok"),
    )
    return out.select(
        F.col("rows_used").cast("bigint"),
        F.col("train_rows").cast("bigint"),
        F.col("test_rows").cast("bigint"),
        F.when(F.col("_t") > 0, round_row(F.try_divide(F.col("_ok"), F.col("_t")) * 100)).alias(
            "test_accuracy_pct"
        ),
    )


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importance of each feature in the forest, ranked (ties by feature name)."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(
        [(f, float(v)) for f, v in zip(FEATURES, values)], "feature string, importance double"
    )
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def cross_check(scored_test: DataFrame) -> DataFrame:
    """Counts of (predicted, actual) labels over the held-out rows."""
    return scored_test.groupBy(
        F.col("prediction").cast("int").alias("predicted"), F.col("label").cast("int").alias("actual")
    ).agg(F.count(F.lit(1)).alias("rows"))


def score(model: PipelineModel, obs: DataFrame) -> DataFrame:
    """P(at risk) per row from the saved pipeline, banded at 0.7 and 0.4."""
    data = model_input(obs, keep=["indicator_name", "sector"])
    scored = model.transform(data)
    p = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return scored.withColumn("risk_score", p).withColumn(
        "risk_level",
        F.when(F.col("risk_score") >= 0.7, "High").when(F.col("risk_score") >= 0.4, "Medium").otherwise("Low"),
    )
