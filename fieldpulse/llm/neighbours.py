"""Nearest neighbours by inner product over learned partitions.

The index is fitted on a bounded sample: its exact neighbour graph is cut into partitions of
equal size so that neighbours stay together, and every vector of the table is filed under the
partition whose centre is nearest. A softmax classifier learns in which partitions a vector's
neighbours are and sends each query to the most probable ones; the vectors found there are
ranked by the exact inner product.

A long vector can be the nearest although others point more in the query's direction. So
vectors are filed in groups of similar length, each with all partitions, and a query visits its
partitions in every group. Within a group, a vector is filed with one more coordinate that
brings it to the length of the group's longest, where a query would have a 0: the smaller the
angle then, the larger the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm.common import written
from fieldpulse.session import ensure_on_executors

# Vectors that the graph and the classifier are fitted on.
SAMPLE = 12_000
GRAPH_NEIGHBOURS = 10
# There are half as many partitions as the square root of the table's rows, up to what the sample can tell apart.
MOST_PARTITIONS = 1_024
# Lengths in a group differ by a factor of 2 ** (1 / LENGTH_GROUPS) at most.
LENGTH_GROUPS = 4
# The part of a query's neighbours that its partitions are expected to hold.
REACH = 0.97
LEAST_PROBES = 3
# Vectors that one task compares with a partition's queries at once.
BLOCK_ROWS = 4_000


@dataclass
class Index:
    # A column for each partition: its centre, and the weights by which queries are sent there.
    centres: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def partitions(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where vectors are filed; ``lengths`` has the longest of each one's group."""
        return (_unit(vectors, lengths) @ self.centres).argmax(axis=1)

    def probabilities(self, queries: np.ndarray) -> np.ndarray:
        """Which part of each query's neighbours is expected in each partition."""
        return _softmax(queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.weights + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _unit(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that brings shorter ones to ``lengths``, scaled to length 1."""
    more = np.sqrt(np.maximum(lengths**2 - (vectors**2).sum(axis=1), 0))
    longer = np.column_stack([vectors, more])
    return longer / np.linalg.norm(longer, axis=1, keepdims=True)


def _graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` other rows with the largest inner product for each row."""
    vectors = vectors.astype(np.float32)
    found = np.empty((len(vectors), k), np.int32)
    for a in range(0, len(vectors), 1024):
        near = vectors[a : a + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        found[a : a + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return found


def _partition(unit: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Parts of nearly equal size with few graph edges between them.

    From a start by nearness to random rows, each round lets every row ask for the part
    that most of its neighbours are in; a part that is full takes those that gain most.
    """
    n, rng = len(unit), np.random.default_rng(seed)
    room = int(np.ceil(1.1 * n / parts))
    wish = unit @ unit[rng.choice(n, parts, replace=False)].T
    part = np.full(n, -1)
    for _ in range(rounds):
        part = np.full(n, -1)
        held = np.zeros(parts, np.int64)
        asked = wish.astype(np.float64).copy()
        left = np.arange(n)
        while len(left):
            to = asked[left].argmax(axis=1)
            order = np.lexsort((-asked[left, to], to))
            place = np.arange(len(left)) - np.searchsorted(to[order], to[order])
            fits = place < (room - held)[to[order]]
            part[left[order[fits]]] = to[order[fits]]
            held = np.bincount(part[part >= 0], minlength=parts)
            left = left[order[~fits]]
            asked[:, held >= room] = -np.inf
        centres = np.stack([unit[part == p].mean(axis=0) if (part == p).any() else unit[rng.integers(n)] for p in range(parts)])
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1.0)
        wish = votes / graph.shape[1] + unit @ centres.T
    return part


def _router(queries: np.ndarray, wanted: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a softmax regression from directions to shares of the parts, by gradient descent with momentum."""
    weights = 8.0 * queries.T @ wanted / np.maximum(wanted.sum(axis=0), 1e-9)
    bias = np.zeros(wanted.shape[1])
    speed_w, speed_b = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        wrong = _softmax(queries @ weights + bias) - wanted
        speed_w = 0.9 * speed_w - 4.0 * (queries.T @ wrong / len(queries) + 1e-5 * weights)
        speed_b = 0.9 * speed_b - 1.0 * wrong.mean(axis=0)
        weights, bias = weights + speed_w, bias + speed_b
    return weights, bias


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (id, vector) with a vector that is neither null, empty nor zero and has only finite components."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda x: x != 0)
    )


def fit_index(data: np.ndarray, lengths: np.ndarray, rows: int) -> Index:
    """Fit on sampled vectors and the longest of each one's group, for a table of ``rows`` vectors."""
    parts = int(min(MOST_PARTITIONS, max(1, np.sqrt(rows) // 2), max(1, len(data) // 8)))
    if parts == 1:
        width = data.shape[1] if len(data) else 1
        return Index(np.zeros((width + 1, 1)), np.zeros((width, 1)), np.zeros(1))
    unit, k = _unit(data, lengths), min(GRAPH_NEIGHBOURS, len(data) - 1)
    part = _partition(unit, _graph(unit, k), parts)
    centres = np.stack([unit[part == p].mean(axis=0) if (part == p).any() else np.zeros(unit.shape[1]) for p in range(parts)], axis=1)
    index = Index(centres / np.maximum(np.linalg.norm(centres, axis=0), 1e-9), np.empty(0), np.empty(0))
    # Where the neighbours of each vector are filed, were it a query.
    near = index.partitions(data, lengths)[_graph(data / lengths.max(), k)]
    wanted = np.zeros((len(data), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(data)), k), near.ravel()), 1 / k)
    index.weights, index.bias = _router(data / np.linalg.norm(data, axis=1, keepdims=True), wanted)
    return index


def chosen_partitions(probabilities: np.ndarray, sizes: np.ndarray, k: int) -> list[np.ndarray]:
    """The partitions that each query visits: likely enough together, with more than ``k`` vectors if there are."""
    order = np.argsort(-probabilities, axis=1, kind="stable")
    reached = np.cumsum(np.take_along_axis(probabilities, order, axis=1), axis=1)
    short = (reached < REACH) | (np.cumsum(sizes[order], axis=1) <= k)
    # What is short at one place is short at all earlier ones.
    count = np.maximum(short.sum(axis=1) + 1, LEAST_PROBES)
    return [o[:c] for o, c in zip(order, count)]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``: query_id, rank, id, score.

    Both tables have ``id`` and ``vector`` (arrays of one length). A row is no neighbour of a
    query with its own id; equal scores go to the smaller id; repeated rows of one id with
    one vector count once. Unusable vectors (see ``usable``) take no part. Every vector is
    filed; large partitions are compared in blocks by several tasks. A query gets ``k``
    neighbours if there are so many rows with ids of their own.
    """
    spark = vectors.sparkSession
    ensure_on_executors(spark)
    vectors, queries = (usable(df).select("id", "vector").distinct() for df in (vectors, queries))
    queries = queries.toDF("query_id", "query")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    # Rounded, so that vectors of length 1 are in one group whatever their last digits.
    group = F.round(F.log2(F.greatest(length, F.lit(1e-150))) * LENGTH_GROUPS).cast("int")
    vectors = written(vectors.withColumn("length", length).withColumn("group", group), "vectors")
    groups = vectors.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.max("length").alias("longest")).collect()
    longest = {g["group"]: g["longest"] for g in groups}  # a few thousand at most, as lengths are doubles
    order = F.xxhash64("vector")
    sample = vectors.select("vector", "group").distinct().orderBy(order, "vector").limit(SAMPLE).collect()
    data, lengths = np.array([r["vector"] for r in sample], np.float64), np.array([longest[r["group"]] for r in sample])
    fitted = fit_index(data, lengths, sum(g["rows"] for g in groups))
    index = spark.sparkContext.broadcast(fitted)  # MOST_PARTITIONS columns at most

    def file(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for column, group in batches:
            parts = []
            if len(column):
                parts = index.value.partitions(np.stack(column.to_numpy()).astype(float), group.map(longest).to_numpy())
            yield pd.Series(parts, dtype="int32")

    cell = ["group", "part"]
    filed = written(vectors.withColumn("part", F.pandas_udf(file, "int")("vector", "group")).drop("length"), "filed-vectors")
    blocks = filed.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows"))
    sizes = np.zeros(len(fitted.bias), np.int64)
    for r in blocks.groupBy("part").agg(F.sum("rows").alias("rows")).collect():
        sizes[r["part"]] = r["rows"]

    def send(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            chosen = chosen_partitions(index.value.probabilities(np.stack(column.to_numpy()).astype(float)), sizes, k) if len(column) else []
            yield pd.Series(chosen, dtype=object)

    # One row for each partition of a group.
    blocks = blocks.select(*cell, F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    filed = filed.join(F.broadcast(blocks), cell).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    to = ["to_group", "to_part"]
    sent = queries.withColumn("to_part", F.explode(F.pandas_udf(send, "array<int>")("query")))
    sent = sent.join(F.broadcast(blocks.toDF(*to, "count")), "to_part").select(
        "query_id", "query", *to, F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("to_block")
    )

    def compare(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if not len(stored) or not len(asked):
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "id": "int64", "score": "float64"})
        stored = stored.sort_values("id", kind="stable")
        ids, data = stored["id"].to_numpy(), np.stack(stored["vector"].to_numpy()).astype(float)
        out = []
        wanted = np.stack(asked["query"].to_numpy()).astype(float)
        # How far a score of the matrix product may be off, for a query of length 1.
        slack = 2 * data.shape[1] * np.finfo(float).eps * np.linalg.norm(data, axis=1)
        for a in range(0, len(asked), 256):
            scores = wanted[a : a + 256] @ data.T
            for query, vector, row in zip(asked["query_id"].iloc[a : a + 256], wanted[a : a + 256], scores):
                row[ids == query] = -np.inf
                best = np.arange(len(row))
                if len(row) > k:
                    margin = slack * np.linalg.norm(vector)
                    best = np.flatnonzero(row + margin >= np.partition(row - margin, -k)[-k])
                best = best[row[best] > -np.inf]
                # Each score from its own two vectors, so that equal vectors score exactly the same in any block.
                exact = (data[best] * vector).sum(axis=1)
                first = np.argsort(-exact, kind="stable")[:k]  # rows are in the order of their ids
                best, exact = best[first], exact[first]
                out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": exact}))
        return pd.concat(out)

    found = (
        filed.groupBy(*cell, "block")
        .cogroup(sent.groupBy(*to, "to_block"))
        .applyInPandas(compare, "query_id bigint, id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
