"""End-to-end jobs write tables equal to the standalone queries."""

import tempfile

import pytest

from fieldpulse.operators import indicators as ind
from fieldpulse.plans import indicators as plans
from fieldpulse.plans import management as mgt
from tests.support import rows_of


def _same(a, b):
    cols = b.columns
    assert rows_of([r.asDict() for r in a.select(*cols).collect()], cols) == rows_of(
        [r.asDict() for r in b.collect()], cols
    )


def test_monitoring_run_tables_equal_queries(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    plans.indicator_monitoring_run(spark, sf001, output_dir=out)
    obs = spark.read.parquet(f"{sf001}/indicator_obs.parquet")
    for name, fn in {
        "sector_summary": ind.sector_summary,
        "period_summary": ind.period_summary,
        "location_summary": ind.location_summary,
        "overall_summary": ind.overall_summary,
        "top_performers": ind.top_performers,
        "bottom_performers": ind.bottom_performers,
    }.items():
        _same(spark.read.parquet(f"{out}/{name}"), fn(obs))


def test_budget_run_tables_equal_queries(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    mgt.budget_tracking_run(spark, sf001, output_dir=out)
    _same(spark.read.parquet(f"{out}/budget_kpis"), mgt.budget_kpis(spark, sf001))
    _same(spark.read.parquet(f"{out}/budget_by_category"), mgt.budget_by_category(spark, sf001))


def test_model_refuses_too_few_rows(spark, sf001):
    from fieldpulse.operators import risk_model as rm

    few = spark.read.parquet(f"{sf001}/indicator_obs.parquet").limit(5)
    with pytest.raises(ValueError):
        rm.train(few, tempfile.mkdtemp(prefix="model-") + "/m")


def test_upload_ingest_is_idempotent_and_quarantines(spark, sf001):
    from fieldpulse.plans import ingest

    out = tempfile.mkdtemp(prefix="ingest-")
    table, quarantine = f"{out}/indicators", f"{out}/quarantine"
    first = ingest.indicator_upload_ingest(spark, sf001, indicators_table=table, quarantine_table=quarantine).count()
    again = ingest.indicator_upload_ingest(spark, sf001, indicators_table=table, quarantine_table=quarantine).count()
    stored = spark.read.parquet(table)
    assert first == again == stored.count() == stored.select("obs_id").distinct().count()
    q = spark.read.parquet(quarantine)
    assert q.count() == q.select("obs_id").distinct().count() > 0
    bad = q.filter("array_contains(unreadable_columns, 'target')").select("obs_id")
    assert stored.join(bad, "obs_id").filter("target IS NOT NULL").count() == 0


def test_survey_ingest_is_idempotent(spark, sf001):
    from fieldpulse.plans import ingest

    table = tempfile.mkdtemp(prefix="survey-") + "/indicators"
    n1 = ingest.survey_submission_ingest(spark, sf001, indicators_table=table).count()
    n2 = ingest.survey_submission_ingest(spark, sf001, indicators_table=table).count()
    assert n1 == n2 == spark.read.parquet(table).count()
