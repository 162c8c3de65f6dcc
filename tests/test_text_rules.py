"""Text rules against a direct Python replay with the same patterns over the same rows.

Spark evaluates the rules with Java regexes (Unicode classes switched on); the replay
uses Python's ``re``, whose classes are Unicode by default. Both run over every text of
the documents and audit payloads, so dialect differences on the multilingual text show.
"""

import os
import re

import pytest

from fieldpulse.functions.rules import PII_KEYWORDS, RISKY_RULES, SECRET_RULES, SENSITIVE_TEXT_RULES, SKIPPED_SOURCES
from fieldpulse.operators import privacy as pv
from fieldpulse.operators import textscan as ts


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    audit = spark.read.parquet(f"{folder}/audit_logs.parquet")
    return ts.texts_from(docs, audit)


def _rows(texts):
    return [r.asDict() for r in texts.collect()]


def test_sensitive_and_secret_rules_match_python(spark, folder):
    texts = _texts(spark, folder)
    rows = _rows(texts)
    for rules, flags, scan in (
        (SENSITIVE_TEXT_RULES, re.IGNORECASE, ts.sensitive_text),
        (SECRET_RULES, 0, ts.secret_scan),
    ):
        compiled = [(name, re.compile(p, flags)) for name, p in rules]
        want = {
            (r["source_table"], r["doc_id"], name)
            for r in rows
            if r["text"] is not None
            for name, p in compiled
            if p.search(r["text"])
        }
        got = {(r["source_table"], r["doc_id"], r["rule"]) for r in scan(texts).collect()}
        assert got == want
        assert want


def test_risky_rules_match_python(spark, folder):
    texts = _texts(spark, folder)
    want = set()
    for r in _rows(texts):
        if r["text"] is None or any(s in (r["source"] or "") for s in SKIPPED_SOURCES):
            continue
        for family, severity, rules in RISKY_RULES:
            for name, p in rules:
                if re.search(p, r["text"]):
                    want.add((r["source_table"], r["doc_id"], family, name, severity))
                    break
    got = {tuple(x) for x in ts.risky_patterns(texts).select("source_table", "doc_id", "family", "rule", "severity").collect()}
    assert got == want


def test_cell_keyword_counts_match_python(spark, folder):
    pattern = re.compile(r"\b(" + "|".join(PII_KEYWORDS) + r")\b", re.IGNORECASE)
    for table in ("audit_logs", "three_w", "indicator_obs"):
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        want = {}
        for row in df.select(*strings).collect():
            for c in strings:
                v = row[c]
                if v is not None and pattern.search(v):
                    want[c] = want.get(c, 0) + 1
        got = {r["column_name"]: r["matches"] for r in pv.value_matches(table, df).collect()}
        assert got == want


def _handle_replay(rows):
    """The handle rule applied account by account in (created_at, id) order."""
    taken, out = set(), {}
    for r in sorted(rows, key=lambda r: (r["created_at"], r["id"])):
        name = re.sub(r"[^a-z0-9]", "", (r["full_name"] or "").strip().lower())
        base = name if name else (r["email"] or "").strip().lower().split("@")[0]
        base = base[:30]
        handle, k = base, 2
        while handle in taken:
            handle, k = f"{base}{k}", k + 1
        taken.add(handle)
        out[r["id"]] = handle
    return out


def test_handles_match_sequential_replay(spark, folder):
    from fieldpulse.operators import handles

    users = spark.read.parquet(f"{folder}/app_users.parquet")
    want = _handle_replay([r.asDict() for r in users.select("id", "full_name", "email", "created_at").collect()])
    got = {r["id"]: r["handle"] for r in handles.unique_handles(users).collect()}
    assert got == want
    assert len(set(got.values())) == len(got)
