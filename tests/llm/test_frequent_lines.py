"""Lines that many documents share, against counting them in Python."""

import random

import numpy as np
import pytest

from fieldpulse.llm import frequentlines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return line.strip(SPACE).translate({c: c + 32 for c in range(65, 91)})


def without_frequent(texts, least):
    lines = [(t or "").split("\n") for t in texts]
    keys = [{key(x) for x in ls} for ls in lines]
    count = {k: sum(k in ks for ks in keys) for k in set().union(*keys)}
    stay = [[x for x in ls if not key(x) or count[key(x)] < least] for ls in lines]
    return [("\n".join(s), len(ls), len(ls) - len(s)) for s, ls in zip(stay, lines)]


@pytest.mark.parametrize("shard_lines, fair_parts", [(4096, 10_000), (8, 4)])
def test_frequent_lines_go_from_every_document(spark, monkeypatch, shard_lines, fair_parts):
    monkeypatch.setattr(frequentlines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(frequentlines, "FAIR_PARTS", fair_parts)
    rng = random.Random(5)
    lines = [f"Line {i}" for i in range(80)] + ["", " \t", "ÄÖ", "äö", "\x00", "\x85edge"]
    pick = lambda: rng.choice([" ", "", "\r"]) + rng.choice([str, str.upper])(lines[min(rng.randrange(90), rng.randrange(90)) % len(lines)]) + rng.choice(["", " \x0b"])
    texts = ["\n".join(pick() for _ in range(rng.randrange(12))) for _ in range(120)] + [None, "", "\n\n", "LINE 1\n" * 5000, "everywhere"]
    texts = [t if i % 2 else f"everywhere\n{t or ''}" for i, t in enumerate(texts)]
    rows = [(i if i % 9 else None, t, "clash", 7) for i, t in enumerate(texts)] + [(5, texts[5], "clash", 7)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, line string, n_dropped int").repartition(4)
    found = frequentlines.drop_frequent_lines(df, least=6)
    expected = without_frequent([r[1] for r in rows], 6)
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped, r.line) for r in found.collect()]
    assert sorted(got, key=str) == sorted([(r[0], *e, "clash") for r, e in zip(rows, expected)], key=str)
    assert sum(e[2] for e in expected) > 5000
    assert frequentlines.drop_frequent_lines(df.limit(0)).count() == 0


def test_every_digest_has_a_place_of_its_own():
    digests = np.random.default_rng(2).integers(0, 256, (5000, frequentlines.DIGEST_BYTES), np.uint8)
    digests[1::2, :8] = digests[::2, :8]  # pairs that differ in their last bytes alone
    perfect = frequentlines.PerfectHash.build(digests)
    assert sorted(perfect.places(digests)) == list(range(5000))
    assert len(perfect.taken) < 4 * 5000
