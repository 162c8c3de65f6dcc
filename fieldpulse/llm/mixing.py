"""Mixing of sources to token targets by entropy balancing.

Among all document rates that give every source its target of tokens, the one closest to
taking each document once (in relative entropy over tokens) is an exponential tilt: the
rate of a document is ``exp(lambda)`` with one multiplier for its source's constraint. The
multipliers minimise the convex dual ``sum(size * exp(lambda)) - sum(lambda * target)``.
Its Hessian is diagonal, so each Newton step needs only the token sums by source, and all
sources take their steps in parallel.

Rates are then rounded into copies: every document gets the whole part of its rate, and
documents in the order of a hash get one more until the source's target is met; the last
of them counts in part. The cut is found from sums by hash slot, so no task sorts a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm.common import WORD_GAP, written
from fieldpulse.sources.tables import numbered

# Slots of the hash order within a source: a bound on the rows that describe one source.
SLOTS = 1 << 14
# A step moves a multiplier by 1 at most, and no logarithm of a positive double is further from 0 than 745.
NEWTON_STEPS = 760


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_GAP.replace("[", "[^"))), F.lit(0)).cast("long")


def share_out(sources: DataFrame, total_share: float, most_times: float, weights: tuple[float, ...]) -> DataFrame:
    """Targets of ``sources`` (source, source_size): ``total_share`` of all tokens, dealt by weight.

    The weights repeat over the sources in code-point order, null last. A target above
    ``most_times`` its source's size is cut to that, and the excess is dealt again by weight
    to the others until none is above.
    """
    order = [F.col("source").isNull(), F.col("source")]
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    placed = written(
        numbered(sources, order).select(
            "source",
            "source_size",
            (F.col("source_size") * most_times).alias("most"),
            F.element_at(cycle, (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
        ),
        "source-weights",
    )
    level = 0.0
    while True:  # a round caps one more source at least
        capped = F.col("weight") * level >= F.col("most")
        sums = placed.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(capped, F.col("most")).otherwise(0.0)).alias("held"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        if not sums["weights"]:
            break
        risen = ((sums["size"] or 0) * total_share - sums["held"]) / sums["weights"]
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return placed.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def tilt(targets: DataFrame) -> DataFrame:
    """``targets`` with the document ``rate`` of each source, by Newton's method on the dual."""
    def step(x, _):
        return x + F.least(F.lit(1.0), F.col("target") / (F.col("source_size") * F.exp(x)) - 1)
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)
    solvable = (F.col("source_size") > 0) & (F.col("target") > 0)
    return targets.withColumn("rate", F.when(solvable, F.exp(multiplier)).otherwise(0.0))


def mix(
    documents: DataFrame,
    total_share: float = 1.5,
    most_times: float = 2.0,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, source_size, target, rate, taken.

    ``documents`` needs doc_id, text and source. Sizes and ``taken`` count words; a source's
    taken words sum to its target rounded to a whole word. Documents without words are taken
    0 times. A null source is a source of its own; repeated rows are documents of their own.
    Reruns over the same rows agree.
    """
    sized = written(
        documents.select("doc_id", "source", word_count().alias("size")).withColumn(
            "_order", F.xxhash64(F.col("doc_id"), F.lit("mix"))
        ),
        "mix-sizes",
    ).withColumn("_slot", F.pmod("_order", F.lit(SLOTS)))
    by_slot = written(sized.groupBy("source", "_slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    sources = by_slot.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    rates = tilt(share_out(sources, total_share, most_times, weights)).withColumns(
        {
            "_whole": F.floor(F.col("rate") + 1e-9),
            "_extra": F.round("target").cast("long") - F.floor(F.col("rate") + 1e-9) * F.col("source_size"),
        }
    )
    # The slot in which each source's extra copies end, and what is left for it.
    running = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = by_slot.withColumn("_before", F.coalesce(F.sum("slot_size").over(running), F.lit(0)))
    same = F.col("r.source").eqNullSafe(F.col("b.source"))
    cut = (
        rates.alias("r")
        .join(before.alias("b"), same & (F.col("_before") < F.col("_extra")), "left")
        .groupBy("r.source", "source_size", "target", "rate", "_whole", "_extra")
        .agg(F.max(F.struct("_slot", "_before")).alias("_last"))
        .select(
            "source", "source_size", "target", "rate", "_whole",
            F.coalesce("_last._slot", F.lit(-1)).alias("_end"),
            (F.col("_extra") - F.coalesce("_last._before", F.lit(0))).alias("_room"),
        )
    )
    cut = written(cut, "mix-rates")
    joined = sized.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).drop(F.col("c.source"))
    within = Window.partitionBy("source").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = joined.where(F.col("_slot") == F.col("_end")).withColumn(
        "_part", F.greatest(F.lit(0), F.least("size", F.col("_room") - F.coalesce(F.sum("size").over(within), F.lit(0))))
    )
    others = joined.where(F.col("_slot") != F.col("_end")).withColumn(
        "_part", F.when(F.col("_slot") < F.col("_end"), F.col("size")).otherwise(0)
    )
    return others.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        (F.col("_whole") * F.col("size") + F.col("_part")).cast("long").alias("taken"),
    )
