"""Document fingerprints whose distance follows the likeness of the texts.

A text's terms are its pairs of neighbouring words and its last word. The hash of each term votes on the 64
bits of the fingerprint, for a bit it has set and against one it has not, with the term's
length as weight; the majority decides. Similar texts share most terms, so few bits differ.

To find all fingerprints within a Hamming radius, the bits are split into ``radius + 2``
blocks. Two fingerprints that differ in at most ``radius`` bits agree on two whole blocks at
least, so with one table for each pair of blocks, keyed by their bits, a look-up in every
table meets all of them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
RADIUS = 3
# Words longer than this are cut, so that texts without white space have terms too.
LONGEST_WORD = 24
MOST_WEIGHT = 32
_PAIR = (1 << 32) + 1


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[^\x20\x09-\x0D]{{1,{LONGEST_WORD}}}"), F.lit(0))


def fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint (long) for each text column: ``texts`` maps new names to columns.

    A null text counts as empty; a text without words has fingerprint 0. The text columns
    themselves are dropped. Each row is counted in the task that reads it, and only its vote
    sums are shuffled. Two votes share one 64-bit sum, so a text may have 2**26 words.
    """
    others = [c for c in rows.columns if c not in texts.values()]
    words = {name: _words(F.coalesce(F.col(column), F.lit(""))) for name, column in texts.items()}
    numbered = rows.select(F.monotonically_increasing_id().alias("_row"), *others, *[w.alias(f"_{n}") for n, w in words.items()])
    parts = []
    for name in texts:
        column = F.col(f"_{name}")
        pairs = F.arrays_zip(column.alias("a"), F.slice(column, F.lit(2), F.greatest(F.size(column), F.lit(1))).alias("b"))
        parts.append(F.struct(F.lit(name).alias("text"), pairs.alias("pairs")))
    by_text = numbered.select("_row", *others, F.explode(F.array(*parts)).alias("_t"))
    term = by_text.select("_row", *others, F.col("_t.text").alias("_text"), F.explode_outer("_t.pairs").alias("_p"))
    hashed = term.select(
        "_row", *others, "_text",
        F.xxhash64("_p.a", "_p.b").alias("_h"),
        F.coalesce(F.least(F.length("_p.a") + F.coalesce(F.length("_p.b"), F.lit(0)), F.lit(MOST_WEIGHT)), F.lit(0)).cast("long").alias("_w"),
    )
    votes = [F.sum(F.shiftrightunsigned("_h", i).bitwiseAND(F.lit(_PAIR)) * F.col("_w")).alias(f"_v{i}") for i in range(BITS // 2)]
    # The other columns are keys rather than first values: with text among the values Spark would sort all terms.
    counted = hashed.groupBy("_row", "_text", *others).agg(F.sum("_w").alias("_all"), *votes)
    low, bits = F.lit((1 << 32) - 1), F.lit(0).cast("long")
    for i in range(BITS // 2):
        bits = bits.bitwiseOR(F.when(F.col(f"_v{i}").bitwiseAND(low) * 2 > F.col("_all"), F.lit(1 << i)).otherwise(F.lit(0)))
        high = F.lit(1 << (i + 32) if i < 31 else -(1 << 63))
        bits = bits.bitwiseOR(F.when(F.shiftrightunsigned(f"_v{i}", 32) * 2 > F.col("_all"), high).otherwise(F.lit(0)))
    found = counted.select("_row", "_text", *others, bits.alias("_bits"))
    return found.groupBy("_row", *others).agg(
        *[F.coalesce(F.max(F.when(F.col("_text") == n, F.col("_bits"))), F.lit(0)).alias(n) for n in texts]
    ).drop("_row")


def likeness(a: str, b: str) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (query, stored) of distinct fingerprints that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; repeated and null values are dropped, so a
    group of copies is one row. Each pair comes once, equal fingerprints included.
    """
    blocks = radius + 2
    edges = [i * BITS // blocks for i in range(blocks + 1)]
    block = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(blocks)]
    masks = [block[i] | block[j] for i, j in combinations(range(blocks), 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).dropna().distinct()
        keys = F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])
        return distinct.select(name, F.posexplode(keys).alias("_table", "_key"))

    differ = F.col("query").bitwiseXOR(F.col("stored"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    q, s = tables(queries, "query").alias("q"), tables(stored, "stored").alias("s")
    near = (F.col("q._table") == F.col("s._table")) & (F.col("q._key") == F.col("s._key"))
    return q.join(s, near & (F.bit_count(differ) <= radius) & (F.col("q._table") == first)).select("query", "stored")
