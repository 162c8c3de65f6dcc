"""Language of texts, span by span.

A word's script leaves only the languages that are written in it. Each word then gets a
score for every remaining language from letter n-grams, and the Viterbi algorithm labels
the words so that the sum of scores, less a penalty for each switch of language, is
largest. A text's own language is the one whose spans hold most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpulse.llm import textarrays as ta
from fieldpulse.llm.common import written
from fieldpulse.session import ensure_on_executors

BITS = 14
GRAMS = (1, 2, 3)
# Documents of each language that the n-gram scores are learned from.
TRAINING_ROWS = 1000
# What a change of language costs, in natural-log units, and the weight of overlapping n-grams.
SWITCH = 6.0
TEMPER = 0.5
# A language is written in a script that at least this share of its training letters belong to.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"

FOUND = "language string, language_score double, language_spans array<struct<start: bigint, end: bigint, language: string>>"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # for each n-gram size, bucket and language
    scripts: np.ndarray  # for each script and language: may it be written so?


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each n-gram bucket and each script occurs in the words of the texts."""
    script, lower = ta.tables()
    grams, scripts = np.zeros((len(GRAMS), 1 << BITS)), np.zeros(len(ta.SCRIPTS) + 2)
    for a, b in ta.slices(texts):
        points, _ = ta.code_points(texts[a:b])
        of = script[points]
        points = np.where(of > 0, lower[points], ta.GAP).astype(np.uint32)
        scripts += np.bincount(of, minlength=len(scripts))
        for k, n in enumerate(GRAMS):
            grams[k] += np.bincount(ta.grams(points, n, BITS)[of > 0], minlength=1 << BITS)
    scripts[0] = 0
    return grams, scripts


def fit_languages(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang); rows with a null text or lang teach nothing.

    Of each language the ``training_rows`` documents with the smallest id hashes are used,
    with their whole texts. Languages are taken to be few (thousands at most).
    """
    ensure_on_executors(documents.sparkSession)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = written(
        documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "lang")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= training_rows)
        .select("doc_id", "lang")
        .distinct(),
        "language-sample",
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list[np.ndarray]] = {}
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                grams, scripts = _counts(texts.tolist())
                if lang in sums:
                    sums[lang][0] += grams
                    sums[lang][1] += scripts
                else:
                    sums[lang] = [grams, scripts]
        for lang, (grams, scripts) in sums.items():
            yield pd.DataFrame({"lang": [lang], "grams": [grams.astype("<f4").tobytes()], "scripts": [scripts.tobytes()]})

    def add(key, pdf: pd.DataFrame) -> pd.DataFrame:
        grams = sum(np.frombuffer(b, "<f4").astype(float) for b in pdf["grams"])
        scripts = sum(np.frombuffer(b, float) for b in pdf["scripts"])
        return pd.DataFrame({"lang": [key[0]], "grams": [grams.astype("<f4").tobytes()], "scripts": [scripts.tobytes()]})

    schema = "lang string, grams binary, scripts binary"
    rows = (
        documents.select("doc_id", "text", "lang")
        .where(F.col("text").isNotNull())
        .join(chosen, ["doc_id", "lang"], "left_semi")
        .select("lang", "text")
        .mapInPandas(count, schema)
        .groupBy("lang")
        .applyInPandas(add, schema)
        .collect()  # one row for each language
    )
    rows.sort(key=lambda r: r["lang"])
    if not rows:
        return LanguageModel([], np.zeros((len(GRAMS), 1 << BITS, 0), np.float32), np.zeros((len(ta.SCRIPTS) + 2, 0), bool))
    grams = np.stack([np.frombuffer(r["grams"], "<f4").reshape(len(GRAMS), -1) for r in rows], axis=-1).astype(float)
    scripts = np.stack([np.frombuffer(r["scripts"], float) for r in rows], axis=-1)
    smooth = grams + 0.5
    scores = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    scores -= scores.max(axis=2, keepdims=True)  # only differences between languages matter
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0, keepdims=True), 1)
    allowed &= scripts > 0
    return LanguageModel([r["lang"] for r in rows], (TEMPER * scores).astype(np.float32), allowed)


def _best_path(scores: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Viterbi labels of all texts at once; text i has ``counts[i]`` rows of ``scores`` from ``starts[i]``."""
    labels = np.zeros(len(scores), np.int32)
    back = np.zeros(scores.shape, np.int32)
    order = np.argsort(-counts, kind="stable")
    starts, counts = starts[order], counts[order]
    active = len(counts) - np.searchsorted(counts[::-1], np.arange(counts[0] + 1 if len(counts) else 1), "right")
    if not len(counts) or not counts[0]:
        return labels
    total = scores[starts[: active[0]]].copy()
    own = np.arange(scores.shape[1])
    last = total.copy()
    for t in range(1, counts[0]):
        n = active[t]
        at = starts[:n] + t
        best = total[:n].argmax(axis=1)
        switched = total[np.arange(n), best][:, None] - SWITCH
        stay = total[:n] >= switched
        back[at] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, total[:n], switched) + scores[at]
        last[:n] = total[:n]
    state = last.argmax(axis=1)
    for t in range(counts[0] - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return labels


def _steps(scores: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """First words of the steps that a best path takes: single words, or runs of words that surely get one label.

    Take a run of words that all fit language C best. A path that labels any of them C loses
    nothing by labelling all of them so. One that labels none so would save two switches at most,
    so it is no better if the words fit C better than any other language by that much together.
    """
    best = scores.argmax(axis=1)
    first = np.concatenate([[True], (best[1:] != best[:-1]) | (text_of[1:] != text_of[:-1])])
    if scores.shape[1] == 1:
        return np.flatnonzero(first)
    two = np.partition(scores, -2, axis=1)[:, -2:].astype(float)
    sure = np.add.reduceat(two[:, 1] - two[:, 0], np.flatnonzero(first)) >= 2 * SWITCH
    return np.flatnonzero(first | ~sure[np.cumsum(first) - 1])


def _label(texts: list[str], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    script, lower = ta.tables()
    points, offsets = ta.code_points(texts)
    of = script[points]
    starts, ends = ta.runs(of > 0)
    nothing = (UNKNOWN, 0.0, [])
    if not len(starts) or not model.languages:
        return [nothing] * len(texts)
    points = np.where(of > 0, lower[points], ta.GAP).astype(np.uint32)
    letters = np.zeros((len(starts), len(model.languages)), np.float32)
    inside = np.flatnonzero(of)
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    per_letter = model.scores[0][ta.grams(points, GRAMS[0], BITS)[inside]]
    for k, n in enumerate(GRAMS[1:], start=1):
        per_letter = per_letter + model.scores[k][ta.grams(points, n, BITS)[inside]]
    letters = np.add.reduceat(per_letter, first, axis=0)
    allowed = model.scripts[of[starts]]
    letters = np.where(allowed | ~allowed.any(axis=1, keepdims=True), letters, np.float32(-1e6))
    text_of = np.searchsorted(offsets, starts, "right") - 1
    begins = _steps(letters, text_of)
    steps = np.add.reduceat(letters.astype(float), begins, axis=0)
    counts = np.bincount(text_of[begins], minlength=len(texts))
    labels = _best_path(steps, np.cumsum(counts) - counts, counts)
    sizes = np.add.reduceat(ends - starts, begins)
    held = np.zeros((len(texts), len(model.languages)))
    np.add.at(held, (text_of[begins], labels), sizes)
    # Neighbouring steps with one label are one span.
    owner = text_of[begins]
    heads = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])]))
    tails = np.concatenate([begins[heads[1:]], [len(starts)]]) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for i, a, b, lang in zip(owner[heads], starts[begins[heads]], ends[tails], labels[heads]):
        spans[i].append({"start": int(a - offsets[i]), "end": int(b - offsets[i]), "language": model.languages[lang]})
    return [
        (model.languages[int(row.argmax())], float(row.max() / row.sum()), spans[i]) if row.sum() else nothing
        for i, row in enumerate(held)
    ]


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``documents`` with ``found``: language, language_score, language_spans.

    ``language_score`` is the share of letters in spans of that language; spans count code
    points of the text and run from a span's first word to its last. A text that is null or
    has no letter is ``und`` with score 0 and no spans; ties go to the first language by name.
    """
    ensure_on_executors(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size depends on the languages only

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            texts = column.fillna("").tolist()
            rows = [row for a, b in ta.slices(texts, 1_000_000) for row in _label(texts[a:b], shared.value)]
            yield pd.DataFrame(rows, columns=["language", "language_score", "language_spans"])

    return documents.withColumn("found", F.pandas_udf(label, FOUND)("text"))
