"""Results frameworks (logframes): the level-ordered matrix and the framework list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.functions.values import achievement_status, num, ratio, round_agg, strip
from fieldpulse.operators.indicators import one_per_obs
from fieldpulse.session import shared_dir
from fieldpulse.sources.tables import numbered

# Display order of the framework levels (exact case); other levels have no rank.
LEVEL_ORDER = ("Goal", "Outcome", "Output", "Activity")


def level_rank(level):
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LEVEL_ORDER, start=1))):
        rank = F.when(level == name, F.lit(i)).otherwise(rank)
    return rank


def logframe_export(logframes: DataFrame, entries: DataFrame) -> DataFrame:
    """Each framework's entries in level order, numbered within the framework.

    Entries of unknown frameworks drop in the inner join; entries whose level has no
    rank are left out of the export.
    """
    frames = logframes.select(
        F.col("id").alias("logframe_id"), "programme_name", "donor"
    )
    rows = entries.select(
        "logframe_id",
        F.col("id").alias("entry_id"),
        "level",
        level_rank(F.col("level")).alias("level_rank"),
        "description",
        "indicator",
        "means_of_verification",
        "assumptions",
        "target",
        "baseline",
        "responsible_party",
        "timeline",
    ).filter(F.col("level_rank").isNotNull())
    joined = rows.join(frames, "logframe_id", "inner")
    w = Window.partitionBy("logframe_id").orderBy("level_rank", "entry_id")
    return joined.select(
        "logframe_id",
        "programme_name",
        "donor",
        "entry_id",
        F.row_number().over(w).cast("bigint").alias("position"),
        "level",
        "level_rank",
        "description",
        "indicator",
        "means_of_verification",
        "assumptions",
        "target",
        "baseline",
        "responsible_party",
        "timeline",
    )


def ordered_listing(logframes: DataFrame) -> DataFrame:
    """The framework list, newest first (ties by id), numbered from 1."""
    listed = numbered(logframes, (F.col("created_at").desc(), F.col("id").asc()))
    return listed.select(
        F.col("position").cast("bigint").alias("position"),
        "id",
        "programme_name",
        "org_name",
        "donor",
        "start_date",
        "end_date",
        "created_at",
    )


def erase_logframes(logframes: DataFrame, entries: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frameworks without the given ids, and entries without those frameworks' entries.

    Deleting one entry leaves its children, as the frameworks do: ``parent_id`` is not
    followed.
    """
    gone = ids.select(F.col("id").alias("_gone")).distinct()
    kept_frames = logframes.join(gone, logframes["id"] == gone["_gone"], "left_anti")
    kept_entries = entries.join(gone, entries["logframe_id"] == gone["_gone"], "left_anti")
    return kept_frames, kept_entries


def logframe_hierarchy(entries: DataFrame) -> DataFrame:
    """Every entry with its parent entry, and its way down from the topmost one.

    An entry without a parent, or whose parent is not landed, is a root. Chains double in length
    with each step, so a depth of n takes log2(n) steps; each is checkpointed to the shared
    folder. Entries whose chain runs into a circle have no root, depth or path.
    """
    shared_dir(entries.sparkSession)
    parents = entries.select(
        F.col("id").alias("_parent"),
        F.col("level").alias("parent_level"),
        F.col("description").alias("parent_description"),
        F.col("logframe_id").alias("parent_logframe_id"),
    )
    rows = entries.select(F.col("id").alias("entry_id"), "logframe_id", "level", "description", "parent_id").join(
        parents, F.col("parent_id") == F.col("_parent"), "left"
    )
    # ``path`` runs from below ``up``, the ancestor reached so far, down to the entry.
    chains = rows.select("entry_id", F.col("_parent").alias("up"), F.array("entry_id").alias("path")).checkpoint()
    open_before, still_open = -1, chains.where("up is not null").count()
    # A longest chain of n entries also has ancestors of every smaller depth, so some chain ends
    # in each step until only circles are left.
    while still_open not in (0, open_before):
        above = chains.select(F.col("entry_id").alias("_id"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        longer = (
            chains.where("up is not null")
            .join(above, F.col("up") == F.col("_id"))
            .select("entry_id", F.col("_up").alias("up"), F.concat("_path", "path").alias("path"))
        )
        chains = chains.where("up is null").unionByName(longer).checkpoint()
        open_before, still_open = still_open, chains.where("up is not null").count()
    ended = chains.where("up is null").select(F.col("entry_id").alias("_entry"), "path")
    return rows.join(ended, F.col("entry_id") == F.col("_entry"), "left").select(
        "entry_id", "logframe_id", "level", "description", "parent_id",
        "parent_level", "parent_description", "parent_logframe_id",
        F.get("path", F.lit(0)).alias("root_id"),
        F.when(F.col("path").isNotNull(), F.size("path") - 1).alias("depth"),
        "path",
    )


def logframe_progress(logframes: DataFrame, entries: DataFrame, obs: DataFrame) -> DataFrame:
    """Each framework entry's indicator with what its programme has reported for it so far.

    Indicators are the same if their names differ only in case and white space around them.
    Reports are summed per programme and name before they meet the entries, so an indicator that
    many rows report or many entries share stays one row in the join. Entries without an indicator
    or of unknown frameworks are left out; those without reports have no total and no status.
    """
    same = lambda c: F.lower(strip(c))
    reported = (
        one_per_obs(obs, ["programme_id", "indicator_name", "achieved"])
        .groupBy("programme_id", same("indicator_name").alias("_name"))
        .agg(F.count(F.lit(1)).alias("_reports"), F.sum(num("achieved")).alias("total_achieved"))
    )
    frames = logframes.select(F.col("id").alias("logframe_id"), "programme_id")
    listed = entries.select(F.col("id").alias("entry_id"), "logframe_id", "level", "indicator", "baseline", "target", same("indicator").alias("_name"))
    joined = listed.filter(F.col("_name") != "").join(frames, "logframe_id").join(reported, ["programme_id", "_name"], "left")
    pct = F.when(F.col("target") > 0, round_agg(ratio(F.col("total_achieved"), F.col("target")) * 100)).otherwise(F.lit(0.0))
    return joined.withColumn("pct_of_target", F.when(F.col("_reports").isNotNull(), pct)).select(
        "entry_id", "logframe_id", "programme_id", "level", "indicator", "baseline", "target",
        F.coalesce("_reports", F.lit(0)).cast("long").alias("reports"), "total_achieved", "pct_of_target",
        F.when(F.col("_reports").isNotNull(), achievement_status(F.col("pct_of_target"))).alias("status"),
    )
