"""The prefix trie against a plain one in Python, and list sums against following the list."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldpulse.llm import prefixtrie
from fieldpulse.llm.listrank import sums_to_end


def plain_trie(conversations):
    """Rows as prefix_trie gives them, from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(list), {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
        if node:
            children[node[:-1]].append(node)
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def found_trie(df, *more, **options):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefixtrie.prefix_trie(df, *more, **options).collect())


@pytest.mark.parametrize("block", [1024, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(prefixtrie, "BLOCK", block)
    rng = random.Random(3)  # the turns are made up for the test
    turn = lambda d: (rng.choice(["user", ""]), rng.choice(["", "one", "two words", "a  b\tc"]) + "!" * (d > 5))
    conversations = {i: [turn(d) for d in range(rng.randrange(7))] for i in range(150)}
    conversations |= {200 + i: conversations[7] for i in range(40)} | {300: [turn(d) for d in range(400)]}
    conversations[301] = conversations[300][:390]
    rows = [(c, None if d == 0 else d * 2, r or None, t or None, "x") for c, ts in conversations.items() for d, (r, t) in enumerate(ts)]
    rows.append((None, 1, "user", "of no conversation", "x"))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_trie(df, ids, short=50) == plain_trie(conversations)


def test_trie_of_equal_turn_numbers_and_of_nothing(spark):
    df = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "b"), (2, 1, "user", "b"), (2, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    assert [r[:6] for r in found_trie(df)] == [(1, 0, -1, 2, 1, 1), (1, 1, 1, 2, 1, 1), (1, 2, 1, 2, 0, 1)]
    assert found_trie(df.limit(0)) == []


def test_sums_to_end_of_long_and_short_lists(spark):
    rng = random.Random(4)
    items = rng.sample(range(10_000), 3000)
    lists = [items[:2900], items[2900:2999], items[2999:]]
    weight = {i: rng.randrange(-5, 50) for i in items}
    expected = {i: (sum(weight[j] for j in x[n:]), len(x) - n) for x in lists for n, i in enumerate(x)}
    rows = [(i, after, weight[i]) for x in lists for i, after in zip(x, [*x[1:], None])]
    links = spark.createDataFrame(rows, "item long, next long, weight long").withColumn("steps", F.lit(1).cast("long"))
    for short in (5000, 10):
        assert {r.item: (r.weight, r.steps) for r in sums_to_end(links, ["weight", "steps"], short).collect()} == expected
