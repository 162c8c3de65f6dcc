"""Landing of uploaded indicator rows and screening of upload file names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from fieldpulse.functions.rules import UPLOAD_EXTENSIONS
from fieldpulse.functions.values import is_missing, is_numeral, null_if_missing, parse_numeral, text_bytes
from fieldpulse.sources.writes import append_revisions, conform, latest_revisions

# Text cells of a landed indicator row (the upload path and ids are not cells).
INDICATOR_TEXT = (
    "indicator_code", "indicator_name", "sector", "reporting_period", "location", "notes", "data_source",
)
INDICATOR_COLUMNS = (
    "obs_id", "programme_id", "source_file", "row_no", "indicator_code", "indicator_name", "sector",
    "target", "achieved", "reporting_period", "location", "notes", "data_source", "uploaded_at",
)

# The indicators table that every import appends to. ``record_key`` names the import and the
# row's id there; columns that an import doesn't know are null. Records that can be delivered
# again in another form carry a ``revision``: the latest one counts, whatever order they come in.
_TEXT, _LONG, _DOUBLE, _TIME = StringType(), LongType(), DoubleType(), TimestampType()
REVISION = StructType(
    [StructField("fetched_at", _TIME), StructField("page_no", _LONG), StructField("form_uid", _TEXT), StructField("place", IntegerType())]
)
INDICATORS_TABLE = StructType(
    [
        StructField(name, dtype)
        for name, dtype in {
            "record_key": _TEXT, "obs_id": _LONG, "programme_id": _LONG, "source_file": _TEXT, "row_no": _LONG,
            "indicator_code": _TEXT, "indicator_name": _TEXT, "sector": _TEXT, "target": _DOUBLE, "achieved": _DOUBLE,
            "reporting_period": _TEXT, "location": _TEXT, "notes": _TEXT, "data_source": _TEXT, "uploaded_at": _TIME,
            "submission_uuid": _TEXT, "form_uid": _TEXT, "submission_id": _LONG, "submitted": _TEXT, "revision": REVISION,
        }.items()
    ]
)


def record_key(kind: str, *ids: str) -> Column:
    """Key of a row in the indicators table: the kind of import and the row's id columns."""
    return F.concat_ws(":", F.lit(kind), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ids])


def append_indicators(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append rows with a ``record_key`` to the indicators table.

    Rows whose key the table holds are left out, unless they are a later revision. No stored row
    is rewritten; readers see the latest revision of each key.
    """
    append_revisions(spark, conform(rows, INDICATORS_TABLE), path, "record_key", "revision", partition_by=["programme_id"])


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    """The indicators table with one row per key, from the latest revision of records that have any."""
    return latest_revisions(spark.read.schema(INDICATORS_TABLE).parquet(path), "record_key", "revision")


def typed_indicators(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed indicator rows (one per obs_id) and the quarantine of unreadable measures.

    Missing cells become null; period, location and notes that end up null become ''.
    A measure that is present but not a plain decimal numeral is null in the typed row,
    and the row is also listed in the quarantine with the offending columns named.
    """
    rows = obs.select(*INDICATOR_COLUMNS).distinct()
    typed = rows.select(
        "obs_id",
        "programme_id",
        "source_file",
        "row_no",
        null_if_missing("indicator_code").alias("indicator_code"),
        null_if_missing("indicator_name").alias("indicator_name"),
        null_if_missing("sector").alias("sector"),
        parse_numeral(null_if_missing("target")).alias("target"),
        parse_numeral(null_if_missing("achieved")).alias("achieved"),
        F.coalesce(null_if_missing("reporting_period"), F.lit("")).alias("reporting_period"),
        F.coalesce(null_if_missing("location"), F.lit("")).alias("location"),
        F.coalesce(null_if_missing("notes"), F.lit("")).alias("notes"),
        null_if_missing("data_source").alias("data_source"),
        "uploaded_at",
    )
    unreadable = F.array_compact(
        F.array(
            *[
                F.when(~is_missing(c) & ~F.coalesce(is_numeral(c), F.lit(False)), F.lit(c))
                for c in ("target", "achieved")
            ]
        )
    )
    # Copies are equal, so filtering before the distinct keeps one row per obs_id while
    # only the few quarantined rows cross the shuffle.
    quarantine = (
        obs.select("obs_id", "programme_id", "source_file", "row_no", "target", "achieved")
        .withColumn("unreadable_columns", unreadable)
        .filter(F.size("unreadable_columns") > 0)
        .distinct()
    )
    return typed, quarantine


def file_manifest(obs: DataFrame, cell_columns) -> DataFrame:
    """One row per uploaded file with its size: UTF-8 bytes of its rows' cells, and number of rows.

    Copies of a row are told by two 64-bit hashes of its cells, so no text crosses the shuffle.
    """
    size = sum((text_bytes(c) for c in cell_columns), F.lit(0)).cast("bigint")
    # The hash skips nulls, so each cell comes with its own null flag.
    cells = [part for c in cell_columns for part in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(*cells).alias("_hash1"), F.xxhash64(F.lit("second"), *cells).alias("_hash2")]
    rows = obs.select("obs_id", "source_file", size.alias("_size"), *hashes)
    # Placed by file and id, the rows need no further shuffle for either count.
    once = rows.repartition("source_file", "obs_id").distinct()
    return once.groupBy("source_file").agg(F.sum("_size").alias("length"), F.count_distinct("obs_id").alias("original_rows"))


def folder_manifest(spark, path: str) -> DataFrame:
    """Every file under ``path``, named from there on, with its size in bytes; contents aren't read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    below = F.split_part("path", F.lit(path.rstrip("/") + "/"), F.lit(2))
    return listing.select(below.alias("source_file"), F.col("length").cast("bigint").alias("length"))


def safe_name(path):
    """A file name that keeps the whole path apart from '../', '..\\' and NUL, with '_' for all but [a-zA-Z0-9_.-]."""
    cleaned = F.replace(F.replace(F.replace(path, F.lit("../"), F.lit("")), F.lit("..\\"), F.lit("")), F.lit("\x00"), F.lit(""))
    name = F.substring(F.regexp_replace(cleaned, r"[^a-zA-Z0-9_.\-]", "_"), 1, 255)
    return F.when(F.coalesce(F.length(name), F.lit(0)) == 0, F.lit("unknown_file")).otherwise(name)


def extension(name):
    """What follows the last '.' of a file name, in lower case; '' without one."""
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise("")


def screen_files(manifest: DataFrame, limit_mib: int = 10, keep: Sequence[str] = ()) -> DataFrame:
    """Safe name, extension and reject reason (bad extension, too large) per file, after the columns to ``keep``."""
    named = manifest.withColumn("safe_name", safe_name(F.col("source_file")))
    named = named.withColumn("extension", extension(F.col("safe_name")))
    reason = F.when(~F.col("extension").isin(*UPLOAD_EXTENSIONS), F.lit("bad_extension")).when(
        F.col("length") > limit_mib * 1048576, F.lit("too_large")
    )
    return named.select(
        *keep, "source_file", "safe_name", "extension", F.col("length").cast("bigint").alias("length"),
        reason.alias("reject_reason"),
    )
