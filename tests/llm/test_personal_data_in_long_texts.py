"""Texts with very many matches; all addresses are made up for the test."""

import re
import time

from pyspark.sql import functions as F

from fieldpulse.llm import personal


def test_places_and_masks_of_very_many_addresses(spark):
    few = [None, "", "none", "a@b.example, 10.0.0.1"] + [" ".join(f"x{i} 10.0.{i % 256}.{i % 250} y{i}@b.example" for i in range(n)) for n in (99, 100, 101, 250)]
    many = "; ".join(f"10.{i % 250}.{i % 7}.1" for i in range(100_000))
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*few, many])], "doc_id long, text string").repartition(4)
    started = time.monotonic()
    found = personal.find_candidates(df).withColumn("masked", personal.masked("text", "strict_spans"))
    rows = {r.doc_id: r for r in found.select("doc_id", "masked", F.transform("strict_spans", lambda s: F.struct(s["start"], s["end"])).alias("places")).collect()}
    assert time.monotonic() - started < 120
    pattern = re.compile(r"[a-z0-9]+@b\.example|[0-9]+(?:\.[0-9]+){3}")
    for i, text in enumerate([*few, many]):
        assert [tuple(p) for p in rows[i].places] == [m.span() for m in pattern.finditer(text or "")]
        kind = lambda m: "<email>" if "@" in m[0] else "<ip>"
        assert rows[i].masked == (text if text is None else pattern.sub(kind, text))
