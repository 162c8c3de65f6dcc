"""Per-key rules decided in (event time, id) order, for streams and batches.

Some access rules depend on the order of a key's events (and, for the rate limit, on
the rule's own earlier decisions), so no window frame expresses them. They run as
``applyInPandasWithState``: keys are hashed into a fixed number of state groups (one
Python call then serves many keys), and each key's buffer in its group's state holds
its recent events with their decisions. New events are merged into the buffer in (time, id) order and every event
from the earliest new one onwards is decided again, so late or out-of-order arrivals
give the same decisions as one pass over all rows. Decisions that change are emitted
again; the newest decision per event id is the result. The watermark (the allowed
lateness) bounds the buffer: events older than the watermark minus the rule's
look-back can no longer influence any decision and are dropped from state.

The batch form runs the same decision functions over rows sorted by key and time.
"""

from __future__ import annotations

import bisect
import json
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fieldpulse.session import ensure_on_executors

# Per state group: each buffered event's key (as JSON), time, id, text, decision, count.
STATE_SCHEMA = (
    "k array<string>, ts array<bigint>, id array<bigint>, s array<string>, d array<boolean>, n array<bigint>"
)
STATE_GROUPS = 256


@dataclass(frozen=True)
class OrderedRule:
    """A rule over one key's events.

    ``decide(key, ts, s, d, n, start)`` fills the decisions ``d`` and counts ``n`` for
    positions ``start..`` of the time-ordered arrays, reading earlier positions as
    context. ``lookback_us`` is how far back the context must reach.
    """

    keys: tuple[str, ...]
    lookback_us: int
    decide: Callable
    text_column: str | None = None


def _empty_out(keys):
    return pd.DataFrame(columns=[*keys, "id", "ts", "s", "prev_s", "d", "n"])


def _frame(key, keys, ts, ids, s, d, n, rows):
    data = {k: [key[i]] * len(rows) for i, k in enumerate(keys)}
    data.update(
        id=[ids[r] for r in rows],
        ts=[ts[r] for r in rows],
        s=[s[r] for r in rows],
        prev_s=[s[r - 1] if r > 0 else None for r in rows],
        d=[d[r] for r in rows],
        n=[n[r] for r in rows],
    )
    return pd.DataFrame(data)


def _merge(rule: OrderedRule, key, new: pd.DataFrame, old: tuple | None):
    """Merge new events into the buffer; return arrays, the first position to decide
    and which positions are new."""
    ts, ids, s, d, n = (list(x) for x in old) if old else ([], [], [], [], [])
    new = new.drop_duplicates("id")
    new = new[~new["id"].isin(set(ids))]
    if new.empty:
        return None
    events = [(int(t), int(i), v, dd, int(nn), False) for t, i, v, dd, nn in zip(ts, ids, s, d, n)]
    texts = new[rule.text_column].tolist() if rule.text_column else [None] * len(new)
    events += [(int(t), int(i), v, False, 0, True) for t, i, v in zip(new["ts"], new["id"], texts)]
    events.sort(key=lambda e: (e[0], e[1]))
    start = next(p for p, e in enumerate(events) if e[5])
    cols = [list(c) for c in zip(*events)]
    return cols[:5], start, cols[5]


def _key_of(values) -> tuple:
    values = values if isinstance(values, tuple) else (values,)
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and v != v):
            out.append(None)
        elif hasattr(v, "item"):
            out.append(v.item())
        else:
            out.append(v)
    return tuple(out)


def _stream_fn(rule: OrderedRule, bounded: bool):
    """State function for one group of keys (keys are hashed into a fixed number of
    state groups, so one Python call serves many keys)."""

    def fn(group, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        # Without a watermark nothing is ever too late, so nothing leaves the state.
        watermark_us = state.getCurrentWatermarkMs() * 1000 if bounded else None
        buffers: dict[str, tuple] = {}
        if state.exists:
            ks, ts, ids, s, d, n = state.get
            for i, kj in enumerate(ks):
                b = buffers.setdefault(kj, ([], [], [], [], []))
                for col, values in zip(b, (ts, ids, s, d, n)):
                    col.append(values[i])
        outs = []
        if not state.hasTimedOut:
            new = pd.concat(list(pdfs), ignore_index=True)
            if not new.empty:
                for values, part in new.groupby(list(rule.keys), sort=False, dropna=False):
                    key = _key_of(values)
                    kj = json.dumps(key)
                    merged = _merge(rule, key, part, buffers.get(kj))
                    if merged is None:
                        continue
                    (ts, ids, s, d, n), start, fresh = merged
                    before = list(zip(d, n))
                    rule.decide(key, ts, s, d, n, start)
                    # A new event also changes what its successor follows.
                    rows = [
                        p for p in range(start, len(ts)) if fresh[p] or (d[p], n[p]) != before[p] or (p > 0 and fresh[p - 1])
                    ]
                    outs.append(_frame(key, rule.keys, ts, ids, s, d, n, rows))
                    buffers[kj] = (ts, ids, s, d, n)
        if bounded:
            horizon = watermark_us - rule.lookback_us
            for kj in list(buffers):
                cols = buffers[kj]
                keep = [p for p, t in enumerate(cols[0]) if t > horizon]
                if keep:
                    buffers[kj] = tuple([c[p] for p in keep] for c in cols)
                else:
                    del buffers[kj]
        if not buffers:
            if state.exists:
                state.remove()
        else:
            flat = ([], [], [], [], [], [])
            for kj, cols in buffers.items():
                flat[0].extend([kj] * len(cols[0]))
                for target, values in zip(flat[1:], cols):
                    target.extend(values)
            state.update(flat)
            if bounded:
                newest = max(flat[1]) // 1000
                state.setTimeoutTimestamp(max(newest + rule.lookback_us // 1000 + 1, watermark_us // 1000 + 1))
        yield pd.concat(outs, ignore_index=True) if outs else _empty_out(rule.keys)

    return fn


def _sorted_fn(rule: OrderedRule, key_count: int):
    """Decide rows that arrive sorted by (key, time, id), one Arrow batch at a time.

    Only the current key's look-back rows are kept between batches, so memory stays
    bounded by the rule's window even for a key with a very large share of events.
    """

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, buf = None, ([], [], [], [], [])
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(*[pdf[k] for k in rule.keys])) if key_count > 1 else list(zip(pdf[rule.keys[0]]))
            texts = pdf[rule.text_column].tolist() if rule.text_column else [None] * len(pdf)
            out = []
            start = 0
            while start < len(pdf):
                key = keys[start]
                end = start
                while end < len(pdf) and keys[end] == key:
                    end += 1
                if key != current:
                    current, buf = key, ([], [], [], [], [])
                ts, ids, s, d, n = (list(x) for x in buf)
                first = len(ts)
                ts += [int(t) for t in pdf["ts"].iloc[start:end]]
                ids += [int(i) for i in pdf["id"].iloc[start:end]]
                s += texts[start:end]
                d += [False] * (end - start)
                n += [0] * (end - start)
                rule.decide(key, ts, s, d, n, first)
                out.append(_frame(key, rule.keys, ts, ids, s, d, n, range(first, len(ts))))
                newest = ts[-1]
                keep = [p for p, t in enumerate(ts) if t > newest - rule.lookback_us]
                # Keep the last row too: a rule that looks at the previous event needs it.
                if not keep or keep[0] > len(ts) - 1:
                    keep = [len(ts) - 1]
                buf = tuple([x[p] for p in range(min(keep[0], len(ts) - 1), len(ts))] for x in (ts, ids, s, d, n))
                start = end
            if out:
                yield pd.concat(out, ignore_index=True)

    return fn


def _out_schema(events: DataFrame, keys: Sequence[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in events.schema.fields}
    return ", ".join([f"{k} {types[k]}" for k in keys] + ["id bigint", "ts bigint", "s string", "prev_s string", "d boolean", "n bigint"])


def _prepare(events: DataFrame, rule: OrderedRule, time_col: str) -> DataFrame:
    cols = [*rule.keys, F.col("id").cast("bigint").alias("id"), F.col(time_col), F.unix_micros(time_col).alias("ts")]
    if rule.text_column:
        cols.append(F.col(rule.text_column))
    return events.select(*cols)


def decide_stream(events: DataFrame, rule: OrderedRule, time_col: str, lateness: str | None) -> DataFrame:
    """Decisions for a streaming event table (update mode; newest per id wins).

    With a ``lateness`` (such as ``"7 days"``), events that far behind the newest event
    time seen are dropped by the watermark and state older than the watermark minus the
    look-back is released; choose it above the sources' worst delivery delay. With
    ``None`` there is no watermark: any arrival order gives the one-pass result, and
    each key keeps its whole history in state.
    """
    ensure_on_executors(events.sparkSession)
    prepared = _prepare(events, rule, time_col)
    if lateness is not None:
        prepared = prepared.withWatermark(time_col, lateness)
    prepared = prepared.withColumn("_group", F.pmod(F.xxhash64(*rule.keys), F.lit(STATE_GROUPS)))
    return prepared.groupBy("_group").applyInPandasWithState(
        _stream_fn(rule, lateness is not None),
        _out_schema(events, rule.keys),
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout if lateness is not None else GroupStateTimeout.NoTimeout,
    )


def decide_batch(events: DataFrame, rule: OrderedRule, time_col: str) -> DataFrame:
    """The same decisions over a whole table in one pass.

    Rows are hash-partitioned by key and sorted by (key, time, id) within partitions,
    then decided in order by ``mapInPandas``; replayed copies of an id count once.
    """
    ensure_on_executors(events.sparkSession)
    prepared = _prepare(events, rule, time_col).drop(time_col).distinct()
    ordered = prepared.repartition(*rule.keys).sortWithinPartitions(*rule.keys, "ts", "id")
    return ordered.mapInPandas(_sorted_fn(rule, len(rule.keys)), _out_schema(events, rule.keys))


# --- decision functions -------------------------------------------------------------


def sliding_admission(limit_of: Callable, window_us_of: Callable):
    """Admit while fewer than the limit of earlier *admitted* events are younger than the window."""

    def decide(key, ts, s, d, n, start):
        limit, window = limit_of(key), window_us_of(key)
        if start >= len(ts):
            return
        admitted = deque(t for p, t in enumerate(ts[:start]) if d[p] and t > ts[start] - window)
        for p in range(start, len(ts)):
            while admitted and admitted[0] <= ts[p] - window:
                admitted.popleft()
            n[p] = len(admitted)
            d[p] = len(admitted) < limit
            if d[p]:
                admitted.append(ts[p])

    return decide


def quick_switch(gap_us: int):
    """Flag an event under ``gap_us`` after the previous one from another address.

    ``n`` holds the gap in microseconds (-1 for a first event); ``d`` the flag.
    """

    def decide(key, ts, s, d, n, start):
        for p in range(start, len(ts)):
            if p == 0:
                d[p], n[p] = False, -1
                continue
            gap = ts[p] - ts[p - 1]
            differs = s[p] != s[p - 1]
            d[p] = gap < gap_us and differs
            n[p] = gap

    return decide


def window_count(threshold: int, window_us: int):
    """Count events in (t - window, t] up to this one; flag when it reaches ``threshold``."""

    def decide(key, ts, s, d, n, start):
        for p in range(start, len(ts)):
            first = bisect.bisect_right(ts, ts[p] - window_us, 0, p + 1)
            n[p] = p + 1 - first
            d[p] = n[p] >= threshold

    return decide
