"""Stages of the corpus pipeline on small rows, and one run of all of them."""

import os

import corpus_pipeline
from fieldpulse.llm import mixing
from fieldpulse.llm.mixing import word_count
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def test_documents_without_ids_are_mixed_one_by_one(spark):
    rows = [(None, f"word{i} " * 10, s) for s, n in (("a", 110), ("b", 110), ("c", 110)) for i in range(n)] + [(None, "", "a"), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("extra", F.lit(1))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(word_count()).alias("words")).collect()}
    targets = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    assert len({round(t) for t in targets.values()}) > 2
    assert all(abs(found[s] - targets[s]) <= 10 for s in "abc")
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_all_stages_on_the_smallest_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids < {r.doc_id for r in docs.select("doc_id").collect()} and len(ids) > docs.count() / 4
    filled = packed.groupBy("sequence_id").agg(F.sum("piece_tokens").alias("tokens"), F.max(F.col("sequence_offset") + F.col("piece_tokens")).alias("end"))
    assert filled.where("tokens != end or tokens > 2048").count() == 0


def test_packed_sequences_hold_the_texts(spark):
    texts = ["One text.", "long " * 3000, "", "Zwei  Wörter\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id", "piece_start", "piece_tokens", "piece_ids").collect()
    assert all(len(r.piece_ids) == r.piece_tokens for r in rows)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        ids = [i for r in sorted(rows, key=lambda r: r.piece_start) if r.doc_id == doc_id for i in r.piece_ids]
        assert ids[-1] == 1 and tokenizer.decode(ids[:-1], skip_special_tokens=False) == text
