"""Unique login handles from names or e-mail addresses.

Accounts take handles in (created_at, id) order: the base if still free, else the base
followed by the smallest number from 2 that is free. Every handle a base can produce
keeps the base's *stem* (the base without trailing digits), so handles only ever clash
within one stem. Accounts are grouped by stem and each group is resolved in order by a
pandas function over rows sorted by (stem, created_at, id); different stems run in
parallel, and only the current stem's taken handles are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.values import strip
from fieldpulse.session import ensure_on_executors

_OUT_SCHEMA = "id long, handle string"


def handle_base(full_name, email):
    """Lower-case a-z0-9 of the trimmed name, else the e-mail local part; cut to 30."""
    from_name = F.regexp_replace(F.lower(strip(full_name)), "[^a-z0-9]", "")
    from_email = F.substring_index(F.lower(strip(email)), "@", 1)
    base = F.when(F.coalesce(F.length(from_name), F.lit(0)) > 0, from_name).otherwise(
        F.coalesce(from_email, F.lit(""))
    )
    return F.substring(base, 1, 30)


def _resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    stem, taken, next_k = None, set(), {}
    for pdf in batches:
        handles = []
        for row_stem, base in zip(pdf["stem"], pdf["base"]):
            if row_stem != stem:
                stem, taken, next_k = row_stem, set(), {}
            if base not in taken:
                handle = base
            else:
                # Handles are only ever added, so the smallest free number for a base
                # never goes down; the search resumes where it last stopped.
                k = next_k.get(base, 2)
                while f"{base}{k}" in taken:
                    k += 1
                handle = f"{base}{k}"
                next_k[base] = k + 1
            taken.add(handle)
            handles.append(handle)
        yield pd.DataFrame({"id": pdf["id"].to_numpy(), "handle": handles})


def unique_handles(app_users: DataFrame) -> DataFrame:
    """One distinct handle per account."""
    rows = app_users.select(
        "id", "created_at", handle_base(F.col("full_name"), F.col("email")).alias("base")
    ).withColumn("stem", F.regexp_replace("base", "[0-9]+$", ""))
    ensure_on_executors(app_users.sparkSession)
    ordered = rows.repartition("stem").sortWithinPartitions("stem", "created_at", "id")
    return ordered.mapInPandas(_resolve, _OUT_SCHEMA)
