"""Document quality from supervised subword embeddings.

Each document is a bag of hashed features: its words, pairs of neighbouring words, and
character 3- and 4-grams. A learned vector per feature is averaged over the document and
a softmax layer turns the average into the probability of good quality. Both are trained
together by stochastic gradient descent in NumPy on a bounded sample of labelled rows.

The output layer is linear, so once trained each feature's vector folds into one number,
and scoring a document is a table lookup and a mean, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import textarrays as ta
from fieldpulse.session import ensure_on_executors

BITS = 16
DIMENSIONS = 8
# Labelled rows that the model is fitted on, and the passes over them.
TRAINING_ROWS = 3000
EPOCHS = 3


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the number of the text that each belongs to."""
    points, offsets = ta.code_points(texts)
    starts, ends = ta.runs((points != 0x20) & ((points < 9) | (points > 13)))
    words = ta.word_hashes(points, starts, ends)
    text_of_word = np.searchsorted(offsets, starts, "right") - 1
    # The difference of neighbours' hashes names the pair, and a repeated word is always the same feature.
    pair = np.flatnonzero(text_of_word[1:] == text_of_word[:-1])
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    found, owners = [], []
    for n in (3, 4):
        inside = np.flatnonzero(owner[n - 1 :] == owner[: len(owner) - n + 1]) if len(owner) >= n else np.zeros(0, int)
        found.append(ta.grams(points, n, BITS)[inside])
        owners.append(owner[inside])
    found += [ta.buckets(words, BITS), ta.buckets(words[pair + 1] - words[pair] + np.uint64(7), BITS)]
    owners += [text_of_word, text_of_word[pair]]
    return np.concatenate(found), np.concatenate(owners)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        texts = pdf["text"].fillna("").tolist()
        for i, text in enumerate(texts):
            features, _ = _features([text])
            ids, counts = np.unique(features, return_counts=True)
            yield pd.DataFrame(
                {
                    "label": [int(pdf["label"].iloc[i])],
                    "ids": [ids.astype("<i4").tobytes()],
                    "counts": [counts.astype("<f4").tobytes()],
                }
            )


def _train(rows: list, seed: int = 7, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Feature scores and bias of the log-odds of label 1, after gradient descent on the vectors and the softmax layer."""
    labels = np.array([r["label"] for r in rows], float)
    positive = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(positive / (1 - positive)))
    if len(set(labels)) < 2:
        return np.zeros(1 << BITS, np.float32), prior
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS))
    output = np.zeros((2, DIMENSIONS))
    bias = np.array([0.0, prior])
    bags = [(np.frombuffer(r["ids"], "<i4"), np.frombuffer(r["counts"], "<f4").astype(float)) for r in rows]
    total = EPOCHS * len(bags)
    for step in range(total):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        row = order[step % len(bags)]
        ids, counts = bags[row]
        if not len(ids):
            continue
        pace = rate * (1 - step / total)
        share = counts / counts.sum()
        mean = share @ vectors[ids]
        logits = output @ mean + bias
        p = np.exp(logits - logits.max())
        p /= p.sum()
        p[int(labels[row])] -= 1
        back = p @ output
        output -= pace * np.outer(p, mean)
        bias -= pace * 0.1 * p
        # A feature's own step is scaled up from its share, else long documents would hardly move their vectors.
        vectors[ids] -= pace * np.outer(np.minimum(share * 50, 1.0), back)
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0])


def fit_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Learn quality from ``documents`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    The model sees at most ``training_rows`` labelled documents, those whose ids have the
    smallest hashes; their whole texts count. Rows with a null id, label or text are left
    out, and an id labelled twice takes the larger label. Without rows of both labels
    every document gets the share of label 1 as its score.
    """
    ensure_on_executors(documents.sparkSession)
    chosen = (
        labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    rows = (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")  # at most training_rows rows
        .select("text", "label")
        .mapInPandas(_bags, "label int, ids binary, counts binary")
        .collect()
    )
    return _train(sorted(rows, key=lambda r: (r["ids"], r["counts"], r["label"])))


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """All rows and columns of ``documents`` with ``quality_score``, the probability of label 1.

    A null or empty text has no features and gets the score of the bias alone.
    """
    ensure_on_executors(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2**BITS numbers

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for column in batches:
            texts = column.fillna("").tolist()
            logits = np.full(len(texts), bias)
            for a, b in ta.slices(texts):
                features, owner = _features(texts[a:b])
                total = np.bincount(owner, weights[features], b - a)
                logits[a:b] += total / np.maximum(np.bincount(owner, minlength=b - a), 1)
            yield pd.Series(1 / (1 + np.exp(-logits)))

    return documents.withColumn("quality_score", F.pandas_udf(score, "double")("text"))
