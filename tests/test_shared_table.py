"""Imports that share a table, row counts of cleaning, and streams that keep running."""

from fieldpulse.plans import ingest, streams
from fieldpulse.sources.landing import read_indicators


def test_all_imports_append_to_one_indicators_table_once(spark, sf0001, scratch_dir):
    table = f"{scratch_dir}/indicators"
    downloaded = spark.createDataFrame([(1, "Clinics", "12"), (2, "Schools", None)], "id int, name string, value string")
    counts = []
    for _ in range(2):
        uploads = ingest.indicator_upload_ingest(spark, sf0001, table, f"{scratch_dir}/quarantine").count()
        surveys = ingest.survey_submission_ingest(spark, sf0001, table).count()
        ingest.external_table_ingest(spark, downloaded, table, "facilities", "id", "name", "value", "Health")
        counts.append((uploads, surveys, read_indicators(spark, table).count()))
    assert counts[0] == counts[1]
    assert counts[0][0] > 0 and counts[0][1] > 0
    assert counts[0][2] == counts[0][0] + counts[0][1] + 2
    stored = read_indicators(spark, table).where("record_key like 'external:%'").select("indicator_name", "achieved").collect()
    assert {tuple(r) for r in stored} == {("Clinics", 12.0), ("Schools", 0.0)}


def test_running_stream_reads_before_its_first_commit_and_stops(spark, sf0001, scratch_dir):
    for job, batch in (
        (streams.failed_login_lockout_stream, streams.lockout_batch(spark.read.parquet(f"{sf0001}/logins.parquet"))),
        (streams.quality_monitor_stream, None),
    ):
        running = job(spark, sf0001, f"{scratch_dir}/{job.__name__}", trigger="1 second")
        try:
            early = running.result()
            running.query.processAllAvailable()
            late = running.result()
            assert early.dtypes == late.dtypes
            assert late.count() == batch.count() if batch is not None else late.count() > 0
        finally:
            running.query.stop()
        assert not running.query.isActive
