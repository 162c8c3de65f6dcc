"""Empty filters, second runs, late events and briefs, on the landed tables and small rows."""

from pyspark.sql import functions as F

from fieldpulse.operators import reporting
from fieldpulse.plans import management, streams
from fieldpulse.sources.tables import read_table


def test_empty_filters_give_every_row(spark, sf0001):
    found = management.scoped_records(spark, sf0001, None, None, None).groupBy("table_name").count()
    assert {r.table_name: r["count"] for r in found.collect()} == {
        t: read_table(spark, sf0001, t).count() for t in ("indicator_obs", "budget_lines", "three_w")
    }


def test_default_streams_accept_late_files_in_any_order(spark, sf0001, scratch_dir):
    logins = read_table(spark, sf0001, "logins")
    mixed = logins.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(3)))
    for part in range(3):
        mixed.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/logins.parquet")
    found = streams.suspicious_login_stream(spark, scratch_dir, files_per_batch=1)
    want = streams.suspicious_login_batch(logins)
    assert found.count() == want.count() and found.exceptAll(want.select(found.columns)).count() == 0


def test_briefs_have_a_row_for_each_sector_and_given_guidance(spark, sf0001):
    obs, frames = (read_table(spark, sf0001, t) for t in ("indicator_obs", "logframes"))
    guidance = frames.where("donor is not null").select("donor").distinct().withColumn("guidance", F.lit("Be brief."))
    found = reporting.report_briefs(obs, frames, guidance)
    sections = {r.section: r["count"] for r in found.groupBy("section").count().collect()}
    assert set(sections) == {"figures", "programme", "risk", "sector", "guidance"}
    assert sections["sector"] == reporting.ind.sector_summary(obs).count()
