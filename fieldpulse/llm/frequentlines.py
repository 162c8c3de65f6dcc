"""Removal of lines that occur in many documents, with an index instead of a join of lines.

Every distinct line of the corpus is known by a digest. The digests are dealt to shards, and
each shard builds a minimal perfect hash: it gives every digest a place of its own in two
compact arrays, one of fingerprints and one of document counts, without storing the digests. The
documents' digests are then dealt to the same shards and read their counts at those places.
A task holds the arrays of one shard at a time and streams past them what asks for it, so a
line that is in every document costs no memory. Arrays that are asked for more often than
others are copied to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.common import written
from fieldpulse.session import ensure_on_executors

WHITE_SPACE = b" \t\n\x0b\x0c\r"
DIGEST_BYTES = 12
# Distinct lines in a shard, about, and slots for each of them in a level of its hash.
SHARD_LINES = 4096
SLOTS = 2
# Shards that get more than this part of all questions are copied; there can't be more than this number of them.
FAIR_PARTS = 10_000
SHARD = "shard int, sizes array<int>, taken binary, fingerprints binary, counts binary"


def digest(line: bytes) -> bytes | None:
    """What a line is known by: white space around it and the case of A-Z don't count. None if nothing is left."""
    key = line.strip(WHITE_SPACE).lower()
    return blake2b(key, digest_size=DIGEST_BYTES).digest() if key else None


class PerfectHash:
    """Places 0 to n-1 for n distinct digests.

    A level is a row of slots. A digest that has its slot to itself stays there, the others go
    on to a smaller level. The place is the number of taken slots before its own.
    """

    def __init__(self, sizes: list[int], taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.before = np.cumsum(taken) - taken

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        sizes, levels, left = [], [], digests
        while len(left):
            slots = cls._slots(left, len(sizes), SLOTS * len(left))
            alone = np.bincount(slots, minlength=SLOTS * len(left)) == 1
            sizes.append(len(alone))
            levels.append(alone)
            left = left[~alone[slots]]
        return cls(sizes, np.concatenate(levels) if levels else np.empty(0, bool))

    @staticmethod
    def _slots(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        """Slots of a level, from all bits of the digests, independent of other levels."""
        words = digests.view("<u4").reshape(len(digests), DIGEST_BYTES // 4).astype(np.uint64)
        x = np.full(len(words), (level + 1) * 0x9E3779B97F4A7C15 % 2**64, np.uint64)
        for column in words.T:
            x = (x ^ column) * np.uint64(0xBF58476D1CE4E5B9)
            x ^= x >> np.uint64(29)
        return ((x >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def places(self, digests: np.ndarray) -> np.ndarray:
        """The place of each digest; -1 or any place for one that the hash wasn't built over."""
        out, open_, start = np.full(len(digests), -1), np.arange(len(digests)), 0
        for level, size in enumerate(self.sizes):
            slots = start + self._slots(digests[open_], level, size)
            here = self.taken[slots]
            out[open_[here]] = self.before[slots[here]]
            open_, start = open_[~here], start + size
        return out


def as_matrix(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST_BYTES)


def _fingerprints(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, -4:]).view("<u4").ravel()


def build_index(counts: DataFrame, shards: int) -> DataFrame:
    """A row of arrays for each shard of the distinct lines ``counts`` (line: binary, documents: long)."""

    def build(key, lines: pd.DataFrame) -> pd.DataFrame:
        digests = as_matrix(lines["line"])
        perfect = PerfectHash.build(digests)
        order = np.argsort(perfect.places(digests))
        found = {
            "shard": key[0],
            "sizes": perfect.sizes,
            "taken": np.packbits(perfect.taken).tobytes(),
            "fingerprints": _fingerprints(digests[order]).tobytes(),
            "counts": lines["documents"].to_numpy()[order].clip(max=2**32 - 1).astype("<u4").tobytes(),
        }
        return pd.DataFrame([found])

    return counts.withColumn("shard", shard_of("line", shards)).groupBy("shard").applyInPandas(build, SHARD)


def shard_of(line: str, shards: int):
    return F.pmod(F.xxhash64(line), F.lit(shards)).cast("int")


class Shard:
    """The arrays of one shard, ready to be asked."""

    def __init__(self, row: dict):
        size = sum(row["sizes"])
        self.perfect = PerfectHash(row["sizes"], np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=size).astype(bool))
        self.fingerprints, self.counts = (np.frombuffer(row[k], "<u4") for k in ("fingerprints", "counts"))

    def documents(self, digests: np.ndarray) -> np.ndarray:
        """In how many documents each line is; 0 for a line that isn't in the index."""
        places = self.perfect.places(digests)
        known = (places >= 0) & (self.fingerprints[places] == _fingerprints(digests))
        return np.where(known, self.counts[places], 0)


def frequent_lines(asked: DataFrame, index: DataFrame, loads: DataFrame, shards: int, least: int) -> DataFrame:
    """Those rows of ``asked`` (document, line) whose line is in ``least`` documents or more.

    ``loads`` (shard, copies) names the shards that are copied to several tasks.
    """
    arrays = index.join(F.broadcast(loads), "shard", "left").select(
        "shard", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)).alias("copy"),
        F.lit(None).cast("long").alias("document"), F.lit(None).cast("binary").alias("line"),
        F.struct("sizes", "taken", "fingerprints", "counts").alias("arrays"),
    )
    questions = asked.withColumn("shard", shard_of("line", shards)).join(F.broadcast(loads), "shard", "left").select(
        "shard", F.pmod("document", F.coalesce("copies", F.lit(1))).cast("int").alias("copy"), "document", "line",
        F.lit(None).cast(arrays.schema["arrays"].dataType).alias("arrays"),
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            arrays, lines = batch.column("arrays"), batch.column("line")
            starts = np.flatnonzero(arrays.is_valid().to_numpy(zero_copy_only=False))
            found = np.zeros(batch.num_rows, bool)
            for start, end in zip([-1, *starts], [*starts, batch.num_rows], strict=True):
                if start >= 0:
                    shard = Shard(arrays[int(start)].as_py())
                if end > start + 1:
                    found[start + 1 : end] = shard.documents(as_matrix(lines[start + 1 : end].to_pylist())) >= least
            yield batch.select(["document", "line"]).filter(pa.array(found))

    dealt = arrays.unionByName(questions).repartition("shard", "copy")
    # A shard's arrays come first, as their document is null.
    ordered = dealt.sortWithinPartitions("shard", "copy", F.col("document").asc_nulls_first(), F.col("line").asc_nulls_first())
    return ordered.mapInArrow(answer, "document long, line binary")


def drop_frequent_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """``documents`` without the lines that occur in at least ``least`` of them.

    Lines end at a line feed. Two lines are the same if they differ only in white space at their
    ends or in the case of A-Z; within a document a line counts once, and repeated rows are
    documents of their own. Lines without anything but white space stay. A text that is null
    counts as one empty line. ``text`` holds what stays, ``n_lines`` the lines before and
    ``n_dropped`` those that went; existing columns of these two names are replaced. The table
    needs doc_id and text; all other columns stay as they are.
    """
    ensure_on_executors(documents.sparkSession)

    @F.arrow_udf("array<binary>")
    def lines_of(texts: pa.Array) -> pa.Array:
        found = ({digest(line) for line in (text.as_py() or b"").split(b"\n")} - {None} for text in texts)
        return pa.array([list(x) for x in found], pa.list_(pa.binary()))

    # Documents with equal ids and texts may share a key: which lines go depends on the lines alone.
    key = F.xxhash64("doc_id", "text")
    asked = written(documents.select(key.alias("document"), lines_of(F.col("text").cast("binary")).alias("lines")), "document-lines")
    asked = asked.select("document", F.explode("lines").alias("line"))
    counts = written(asked.groupBy("line").agg(F.count(F.lit(1)).alias("documents")), "line-counts")
    totals = counts.agg(F.count(F.lit(1)).alias("lines"), F.sum("documents").alias("questions")).first()
    shards = -(-totals["lines"] // SHARD_LINES) or 1
    fair = max((totals["questions"] or 0) / FAIR_PARTS, SHARD_LINES)
    loads = (
        counts.groupBy(shard_of("line", shards).alias("shard"))
        .agg(F.ceil(F.sum("documents") / fair).cast("int").alias("copies"))
        .where("copies > 1")
    )
    frequent = frequent_lines(asked, written(build_index(counts, shards), "line-index"), written(loads, "line-loads"), shards, least)
    dropped = frequent.groupBy(F.col("document").alias("_document")).agg(F.collect_set("line").alias("_dropped"))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts, dropped, strict=True):
            lines, gone = (text.as_py() or b"").split(b"\n"), set(gone.as_py() or ())
            stay = [line for line in lines if digest(line) not in gone] if gone else lines
            rows.append((b"\n".join(stay).decode(), len(lines), len(lines) - len(stay)))
        names = ["text", "n_lines", "n_dropped"]
        kinds = [pa.string(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    joined = documents.withColumn("_document", key).join(dropped, "_document", "left")
    found = joined.withColumn("_kept", without(F.col("text").cast("binary"), F.col("_dropped")))
    return found.withColumns({n: F.col(f"_kept.{n}") for n in ("text", "n_lines", "n_dropped")}).drop("_document", "_dropped", "_kept")
