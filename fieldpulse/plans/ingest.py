"""Ingest jobs: uploads, survey pages, catalogue dumps, file screening, role inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpulse.operators import mapping as mp
from fieldpulse.operators.privacy import column_catalogue
from fieldpulse.session import new_run_dir
from fieldpulse.sources import catalog as cat
from fieldpulse.sources import landing as land
from fieldpulse.sources import survey as sv
from fieldpulse.sources.tables import MONITORING_TABLES, read_table, read_tables
from fieldpulse.sources.writes import append_new


def indicator_upload_ingest(
    spark: SparkSession,
    tables_dir: str,
    indicators_table: str | None = None,
    quarantine_table: str | None = None,
) -> DataFrame:
    """Land uploaded rows into the typed indicators table, partitioned by programme.

    Rows already in the table (by obs_id) are not added again, so a rerun after a stop
    or over the same uploads is harmless. Unreadable measures are quarantined with the
    column named. Returns this input's rows as they stand in the table.
    """
    run = new_run_dir(spark, "indicator-ingest")
    target = indicators_table or f"{run}/indicators"
    obs = read_table(spark, tables_dir, "indicator_obs")
    typed, quarantine = land.typed_indicators(obs)
    key = land.record_key("upload", "obs_id")
    land.append_indicators(spark, typed.withColumn("record_key", key), target)
    append_new(spark, quarantine, quarantine_table or f"{run}/quarantine", key="obs_id")
    landed = land.read_indicators(spark, target).join(obs.select(key.alias("record_key")), "record_key", "left_semi")
    return landed.select(*land.INDICATOR_COLUMNS)


SURVEY_COLUMNS = ("submission_uuid", "form_uid", "submission_id", "indicator_name", "sector", "target", "achieved", "location", "submitted")


def survey_submission_ingest(
    spark: SparkSession, tables_dir: str, indicators_table: str | None = None
) -> DataFrame:
    """Flatten landed survey pages into indicator rows and append the new ones.

    A submission that is sent again replaces its earlier form, also if the pages come in several
    runs or in another order. The table may be the one that uploads and other imports are
    appended to. Returns these pages' submissions as they stand in the table.
    """
    target = indicators_table or f"{new_run_dir(spark, 'survey-ingest')}/indicators"
    latest = sv.latest_submissions(sv.flatten_submissions(read_table(spark, tables_dir, "survey_submissions")))
    rows = sv.survey_to_indicators(latest, keep=["_revision"]).withColumnRenamed("_revision", "revision")
    keyed = rows.withColumns({"record_key": land.record_key("survey", "submission_uuid"), "data_source": F.lit("Survey")})
    land.append_indicators(spark, keyed, target)
    landed = land.read_indicators(spark, target).join(keyed.select("record_key"), "record_key", "left_semi")
    return landed.select(*SURVEY_COLUMNS)


def household_survey_run(spark: SparkSession, tables_dir: str, people_table: str | None = None) -> DataFrame:
    """Append the household members of all submissions to a table of people, and count these pages' persons.

    A person is known by submission and place in its list, so the same pages add nobody twice.
    """
    target = people_table or f"{new_run_dir(spark, 'household-survey')}/people"
    latest = sv.latest_submissions(sv.flatten_submissions(read_table(spark, tables_dir, "survey_submissions")))
    people = sv.household_members(latest)
    append_new(spark, people, target, key=["submission_uuid", "person"])
    return sv.people_by_place(people)


def catalogue_resource_ingest(spark: SparkSession, tables_dir: str, indicators_table: str, sector: str = "") -> None:
    """Append the loadable resources of a catalogue dump to the indicators table, with their size as the value.

    Of resources that share an id the first by name, then by size, counts; those without one are left out.
    """
    first = Window.partitionBy("resource_id").orderBy("resource_name", "size")
    resources = (
        cat.catalog_resources(_packages(spark, tables_dir))
        .filter("loadable and resource_id is not null")
        .withColumn("_place", F.row_number().over(first))
        .filter("_place = 1")
        .withColumn("record_key", land.record_key("catalogue", "resource_id"))
    )
    rows = cat.external_to_indicators(resources, "resource_name", "size", sector, keep=["record_key"])
    land.append_indicators(spark, rows, indicators_table)


def indicator_consolidation_run(
    spark: SparkSession, tables_dir: str, indicators_table: str | None = None, quarantine_table: str | None = None, sector: str = ""
) -> DataFrame:
    """Bring uploads, survey submissions and open data into one indicators table and return it.

    Each import only adds what the table doesn't hold yet, so any of them can run again, in any
    order. Uploads with unreadable measures are quarantined. ``sector`` is that of the open data.
    """
    run = new_run_dir(spark, "indicator-consolidation")
    target = indicators_table or f"{run}/indicators"
    indicator_upload_ingest(spark, tables_dir, target, quarantine_table or f"{run}/quarantine")
    survey_submission_ingest(spark, tables_dir, target)
    catalogue_resource_ingest(spark, tables_dir, target, sector)
    return land.read_indicators(spark, target).select(
        "record_key", "programme_id", "indicator_code", "indicator_name", "sector", "target", "achieved",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("reporting_period", "location", "notes")], "data_source",
    )


def external_table_ingest(
    spark: SparkSession,
    table: DataFrame,
    indicators_table: str,
    dataset: str,
    id_col: str,
    indicator_col: str,
    value_col: str,
    sector: str,
    period_col: str | None = None,
) -> None:
    """Append a downloaded open-data table to the indicators table.

    Rows are keyed by ``dataset`` and their ``id_col``, so loading the same table again adds nothing.
    """
    key = land.record_key(f"external:{dataset}", id_col)
    rows = cat.external_to_indicators(table.withColumn("record_key", key), indicator_col, value_col, sector, period_col, keep=["record_key"])
    land.append_indicators(spark, rows, indicators_table)


def survey_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.survey_forms(read_table(spark, tables_dir, "survey_submissions"))


def survey_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sv.survey_questions(read_table(spark, tables_dir, "survey_submissions"))


def _packages(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog_packages")


def catalog_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_datasets(_packages(spark, tables_dir))


def catalog_search(
    spark: SparkSession, tables_dir: str, query: str = "health facilities", country: str | None = "KEN", rows: int = 10
) -> DataFrame:
    return cat.catalog_search(_packages(spark, tables_dir), query, country, rows)


def catalog_dataset_import(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the resource manifest of a catalogue dump and return it."""
    out = output_dir or new_run_dir(spark, "catalog-import")
    cat.catalog_resources(_packages(spark, tables_dir)).write.mode("errorifexists").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def infer_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, MONITORING_TABLES)
    return mp.infer_mapping(column_catalogue(spark, tables))
