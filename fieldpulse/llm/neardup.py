"""Near-duplicate documents by word shingles: MinHash candidates, Bayesian pruning, exact proof.

1. Each text becomes the set of its hashed word shingles and a MinHash signature. Texts with
   equal sets are one class from here on, so exact copies cost nothing.
2. Classes that agree on a band of the signature are candidates. Instead of pairs, each band
   gives a link to its smallest member, and the linked classes form clusters.
3. Within a cluster, signatures are compared batch by batch. After each batch a pair is
   dropped when, by its matches so far, the chance that its similarity reaches the
   threshold is below ``MISS``. Survivors are proved on their full sets, most similar
   first, and pairs that are connected already need no proof.

Clusters of any size are compared in blocks by several tasks. Links within blocks are found
first; classes outside a cluster's largest component are then compared with every block, so
only pairs that are already connected are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import textarrays as ta
from fieldpulse.llm.common import written
from fieldpulse.llm.graph import components
from fieldpulse.session import ensure_on_executors

WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 25, 5
BATCH = 25
MISS = 1e-4
# Classes that one task compares with each other.
BLOCK = 4000
_NO_ID = (1 << 63) - 1

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_SIGNED = "id bigint, text_hash bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary, bands array<bigint>"


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and the first of each text (one more for the end).

    Words are runs without ASCII white space, A-Z lower-cased. Fewer than ``words`` words
    are one shingle; a text without words has none.
    """
    points, offsets = ta.code_points(texts)
    points = np.where((points >= 65) & (points <= 90), points + np.uint32(32), points)
    starts, ends = ta.runs((points != 0x20) & ((points < 9) | (points > 13)))
    hashes = ta.word_hashes(points, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    last = np.repeat(first + np.maximum(counts - words, 0), counts)
    heads = np.flatnonzero(np.arange(len(hashes)) <= last)
    room = (first + counts)[owner[heads]]
    mixed = np.zeros(len(heads), np.uint64)
    for k in range(words):
        at = heads + k
        word = np.where(at < room, hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else 0, 0).astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + word
    mixed ^= mixed >> np.uint64(29)
    owner = owner[heads]
    order = np.lexsort((mixed, owner))
    mixed, owner = mixed[order], owner[order]
    new = np.ones(len(mixed), bool)
    new[1:] = (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1])
    return mixed[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


def _sign(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].fillna("").tolist()
            for a, b in ta.slices(texts, 1_000_000):
                sets, bounds = shingle_sets(texts[a:b], words)
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                signature = np.zeros((b - a, len(_FACTORS)), np.uint32)
                marks = np.zeros((b - a, 2), np.uint64)
                if len(some):
                    heads = bounds[some]
                    for k, factor in enumerate(_FACTORS):
                        signature[some, k] = np.minimum.reduceat((sets * factor) >> np.uint64(32), heads)
                    for k, factor in enumerate(_FACTORS[:2]):
                        mixed = (sets ^ (sets >> np.uint64(32))) * factor
                        marks[some, k] = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), heads)
                bands = np.zeros((b - a, BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    bands = (bands ^ (bands >> np.uint64(30))) * np.uint64(0x94D049BB133111EB) + signature[:, k::BAND_ROWS]
                bands = bands * np.uint64(64) + np.arange(BANDS, dtype=np.uint64)
                yield pd.DataFrame(
                    {
                        "id": pdf["id"].to_numpy()[a:b],
                        "text_hash": pdf["text_hash"].to_numpy()[a:b],
                        "n_shingles": sizes,
                        "set_a": marks[:, 0].view(np.int64),
                        "set_b": marks[:, 1].view(np.int64),
                        "signature": [row.tobytes() for row in signature.astype(np.uint8)],
                        "bands": list(bands.view(np.int64)),
                    }
                )

    return sign


@lru_cache(maxsize=8)
def least_matches(percent: int) -> tuple[int, ...]:
    """After each batch, the fewest matches with which a pair may still reach the threshold, at miss probability MISS."""
    similarity = (np.arange(4000) + 0.5) / 4000
    match = similarity + (1 - similarity) / 256  # signatures keep one byte of each hash
    out = []
    for n in range(BATCH, len(_FACTORS) + 1, BATCH):
        for k in range(n + 1):
            log = k * np.log(match) + (n - k) * np.log1p(-match)
            weight = np.exp(log - log.max())
            if weight[similarity >= percent / 100].sum() >= MISS * weight.sum():
                break
        out.append(k)
    return tuple(out)


def _links(percent: int):
    needed = least_matches(percent)

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        """Links that connect what is similar in one block; ``component`` tells what is connected already."""
        pdf = pdf.drop_duplicates("node")
        n = len(pdf)
        signature = np.frombuffer(b"".join(pdf["signature"]), np.uint8).reshape(n, -1)
        sets = [np.frombuffer(x, np.uint64) for x in pdf["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, root = np.unique(pdf["component"].to_numpy(), return_inverse=True)
        root = root.copy()
        nodes = pdf["node"].to_numpy()
        found = []
        for a in range(0, n, 64):
            same = (signature[a : a + 64, None, :BATCH] == signature[None, :, :BATCH]).sum(axis=2, dtype=np.int16)
            i, j = np.nonzero(same >= needed[0])
            i += a
            # Sizes bound the similarity: smaller / larger.
            keep = (i < j) & (100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])) & (root[i] != root[j])
            i, j = i[keep], j[keep]
            count = same[i - a, j].astype(np.int64)
            for batch, least in enumerate(needed[1:], start=1):
                part = slice(batch * BATCH, (batch + 1) * BATCH)
                count += (signature[i, part] == signature[j, part]).sum(axis=1)
                keep = count >= least
                i, j, count = i[keep], j[keep], count[keep]
            found.append((i, j, count))
        i, j, count = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(-count, kind="stable")
        for at in range(0, len(order), 4096):  # the likeliest pairs first; most are connected when their turn comes
            part = order[at : at + 4096]
            part = part[root[i[part]] != root[j[part]]]
            for a, b in zip(i[part].tolist(), j[part].tolist()):
                if root[a] == root[b]:
                    continue
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
                    root[root == root[b]] = root[a]
        # Each group as a star around its smallest member.
        smallest = pd.Series(nodes).groupby(root).transform("min").to_numpy()
        return pd.DataFrame({"a": nodes, "b": smallest})[nodes != smallest]

    return link


def text_hash(text: str = "text") -> Column:
    """Tells texts with one id apart."""
    return F.xxhash64(text)


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of texts linked by ``100 * shared shingles >= percent * all shingles``.

    Returns one row per row of ``documents`` (doc_id, text): doc_id, text_hash (``text_hash()``
    of the text), n_shingles, component_id (the smallest id of the group) and kept (whether this
    is the group's document with that id). Null, empty and blank texts have no shingles and stay
    alone. Groups go by the texts only: rows without an id or with a repeated one are documents
    of their own. A null id sorts last, so a group's component is null where no member has an
    id; of different texts with the smallest id one is kept, of rows equal in both all are.
    """
    ensure_on_executors(documents.sparkSession)
    keyed = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("id"), text_hash().alias("text_hash"), "text")
    signed = written(keyed.mapInPandas(_sign(words), _SIGNED), "signed")
    classes = written(
        signed.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "text_hash", "signature", "bands")).alias("c"))
        .select("set_a", "set_b", "c.*", F.monotonically_increasing_id().alias("node")),
        "classes",
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("_m")).where("b != _m").select("band", "b")
    clusters = components(banded.join(buckets, "band").select(F.col("node").alias("a"), "b"))
    members = written(
        clusters.join(classes.select("node", "id", "text_hash", "signature"), "node").select("node", "component", "id", "text_hash", "signature"),
        "members",
    )

    def add_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.drop_duplicates("node")  # repeated rows
            texts = pdf["text"].tolist()
            for a, b in ta.slices(texts, 1_000_000):
                sets, bounds = shingle_sets(texts[a:b], words)
                part = pdf.iloc[a:b].drop(columns="text")
                part["shingles"] = [sets[bounds[i] : bounds[i + 1]].tobytes() for i in range(b - a)]
                yield part

    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    fields = "node bigint, cluster bigint, blocks int, signature binary, shingles binary"
    sets = written(
        keyed.where(F.col("text").isNotNull())
        .join(members.join(sizes, "component").withColumnRenamed("component", "cluster"), ["id", "text_hash"])
        .select("node", "cluster", "blocks", "signature", "text")
        .mapInPandas(add_sets, fields),
        "shingle-sets",
    )
    link, edge = _links(percent), "a bigint, b bigint"
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    alone = sets.withColumn("component", F.col("node"))
    links = written(alone.groupBy("cluster", block.alias("block")).applyInPandas(link, edge), "links")
    large = sets.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_across_blocks(large, links, link, edge))
    groups = components(links)
    # Groups of several classes, with the document that each keeps.
    linked = written(groups.join(classes.select("node", "set_a", "set_b", "id", "text_hash"), "node"), "linked")
    first = linked.groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("_linked"))
    linked = linked.join(first, "component").select("set_a", "set_b", "_linked")
    own = F.struct("id", "text_hash")
    whole = classes.select("set_a", "set_b", own.alias("_class")).join(linked, ["set_a", "set_b"], "left").select(
        "set_a", "set_b", F.coalesce("_linked", "_class").alias("_first")
    )
    return signed.join(whole, ["set_a", "set_b"], "left").withColumn("_first", F.coalesce("_first", own)).select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"),
        "text_hash",
        "n_shingles",
        F.nullif("_first.id", F.lit(_NO_ID)).alias("component_id"),
        (F.col("_first") == own).alias("kept"),
    )


def _across_blocks(large: DataFrame, links: DataFrame, link, edge: str) -> DataFrame:
    """Links between the blocks of large clusters.

    Another division into blocks first joins the blocks' main components. What is then
    outside a cluster's largest component meets every block.
    """
    def labelled(known: DataFrame) -> DataFrame:
        groups = components(known).withColumnRenamed("node", "_node")
        return written(
            large.join(groups, F.col("node") == F.col("_node"), "left").withColumn("component", F.coalesce("component", "node")).drop("_node"),
            "labelled",
        )

    again = F.pmod(F.xxhash64("node", F.lit("again")), F.col("blocks"))
    second = written(labelled(links).groupBy("cluster", again.alias("block")).applyInPandas(link, edge), "links")
    nodes = labelled(links.union(second))
    main = nodes.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max(F.struct("count", "component")).alias("_top"))
    nodes = nodes.join(main.select("cluster", F.col("_top.component").alias("_main")), "cluster")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    rest = nodes.where("component != _main")
    parts = rest.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    hosts = nodes.join(parts, "cluster").withColumn("block", block).withColumn("part", every("parts"))
    guests = rest.join(parts, "cluster").withColumn("part", part).withColumn("block", every("blocks"))
    met = hosts.select(*guests.columns).withColumn("block", F.col("block").cast("long")).union(
        guests.withColumn("part", F.col("part").cast("int")).withColumn("block", F.col("block").cast("long"))
    )
    return second.union(written(met.groupBy("cluster", "block", "part").applyInPandas(link, edge), "links"))
