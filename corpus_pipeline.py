"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` takes the table ``documents`` (doc_id, text, lang, source, n_chars)
through the stages in order. Each stage's result is written to the session's shared folder
and read back, so a lost executor costs no more than the stage that is running. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm import mixing, neardup, packing, personal, quality
from fieldpulse.llm.common import held_out, written
from fieldpulse.llm.queries import GOOD
from fieldpulse.sources.tables import read_table

_NO_ID = (1 << 63) - 1


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; the rest go."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).withColumnRenamed("quality", "label")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.where(F.col("quality_score") >= GOOD).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; repeated rows become one.

    Documents without an id, or with a repeated one, are told apart by their texts.
    """
    key = {"_id": F.coalesce("doc_id", F.lit(_NO_ID)), "_hash": neardup.text_hash()}
    kept = neardup.near_duplicates(docs).where("kept").select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.withColumns(key).join(kept.distinct(), ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind and ``n_chars`` counted anew."""
    candidates = personal.find_candidates(docs)
    weights = personal.fit_classifier(candidates)
    masked = personal.classify(candidates, weights).withColumn("text", personal.masked("text", "spans"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for; rows of documents not taken go.

    A document is known by its id, source and text, so documents without an id stay apart.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    taken = mixing.mix(keyed.select(F.col("_key").alias("doc_id"), "source", "text"))
    times = F.ceil(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    copies = taken.groupBy(F.col("doc_id").alias("_key")).agg(times.alias("_copies")).where("_copies > 0")
    joined = keyed.join(copies, "_key")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences in pieces: the token ids of each piece of each document, and where it lies."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
