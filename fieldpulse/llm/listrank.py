"""Ranks and running sums along linked lists that are spread over a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.common import written

# One item in so many is a stop, and a list of so few items is followed by a single task.
STOP_EVERY = 32
SHORT = 4096


def sums_to_end(links: DataFrame, weights: list[str], short: int = SHORT, level: int = 0) -> DataFrame:
    """(item, *weights) with each weight summed from the item to the end of its list, itself included.

    ``links`` has item, next (null at the end) and whole-number weights. Some items, picked by
    hash, are stops. Every item walks to the next stop, in steps that double as it adopts what
    the item it has reached has walked so far. The stops form a list of their own, about
    ``STOP_EVERY`` times shorter, whose sums are found the same way, with other stops at each
    ``level``, and then added to the others'.
    Every step is a join written to the shared folder: no task follows a long list.
    """
    if links.count() <= short:
        return _followed(links, weights)
    stop = lambda c: F.pmod(F.xxhash64(F.col(c), F.lit(level)), F.lit(STOP_EVERY)) == 0
    walked = links.select("item", F.col("next").alias("at"), *weights)
    while True:
        walked = written(walked.withColumn("_open", F.col("at").isNotNull() & ~stop("at")), "list-walks")
        going = walked.where("_open").drop("_open")
        if going.isEmpty():
            break
        reached = walked.select(F.col("item").alias("at"), F.col("at").alias("_at"), *[F.col(w).alias(f"_{w}") for w in weights])
        further = going.join(reached, "at").select("item", F.col("_at").alias("at"), *[(F.col(w) + F.col(f"_{w}")).alias(w) for w in weights])
        walked = walked.where("not _open").drop("_open").unionByName(further)
    stops = walked.where(stop("item")).select("item", F.col("at").alias("next"), *weights)
    sums = written(sums_to_end(stops, weights, short, level + 1), "list-sums")
    others = walked.where(~stop("item")).drop("_open")
    after = sums.select(F.col("item").alias("at"), *[F.col(w).alias(f"_{w}") for w in weights])
    added = others.join(after, "at").select("item", *[(F.col(w) + F.col(f"_{w}")).alias(w) for w in weights])
    return sums.unionByName(added).unionByName(others.where("at is null").drop("at"))


def _followed(links: DataFrame, weights: list[str]) -> DataFrame:
    """The same for a short table, in one task."""

    def follow(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [p for p in parts if len(p)]
        if not parts:
            return
        rows = pd.concat(parts).sort_values("item")
        items, last = rows["item"].to_numpy(), len(rows)
        ends = rows["next"].isna().to_numpy()
        at = np.append(np.where(ends, last, np.searchsorted(items, rows["next"].fillna(0).to_numpy(np.int64))), last)
        sums = np.vstack([rows[weights].to_numpy(np.int64), np.zeros(len(weights), np.int64)])
        while (at != last).any():
            sums, at = sums + sums[at], at[at]
        yield pd.DataFrame({"item": items, **{w: sums[:last, i] for i, w in enumerate(weights)}})

    schema = "item long, " + ", ".join(f"{w} long" for w in weights)
    return links.select("item", "next", *weights).repartition(1).mapInPandas(follow, schema)
