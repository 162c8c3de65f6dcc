"""Jobs over a folder of landed tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm import frequentlines, language, mixing, neardup, neighbours, packing, personal, quality, simhash, warc, whitening, wrappers
from fieldpulse.llm.common import held_out, written
from fieldpulse.session import new_run_dir
from fieldpulse.sources.tables import numbered, read_table

# A document is kept as good when its quality score reaches this value.
GOOD = 0.3


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, to show how they follow the text.

    The edited text swaps the last quarter for the beginning of the next document by id
    (after the last: the first); of several rows with that id, the smallest text counts.
    ``near_documents`` says for every hundredth document id how many other documents have a
    fingerprint within three bits.
    """
    # Both joins below use exactly these two columns, so the texts are shuffled once.
    no_id = F.lit(-(1 << 63))
    documents = read_table(spark, tables_dir, "documents").select(
        F.coalesce("doc_id", no_id).alias("_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    ids = numbered(documents.groupBy("_id").agg(F.max(F.length("text")).alias("_most")), ["_id"])
    count = F.lit(max(ids.count(), 1))
    after = ids.select(F.col("_id").alias("_next"), F.col("position").alias("_at"))
    links = ids.join(after, F.col("_at") == F.col("position") % count + 1).select(F.col("_id").alias("_to"), "_next", "_most")
    heads = (
        documents.join(links, F.col("_id") == F.col("_next"))
        .select("_to", "_next", F.expr("left(text, int(_most div 4))").alias("_head"))
        .groupBy("_to", "_next")
        .agg(F.min("_head").alias("_head"))
    )
    edited = documents.join(heads, F.col("_id") == F.col("_to")).select(
        F.nullif("_id", no_id).alias("doc_id"), "_id", "_next", "text",
        F.length("text").cast("long").alias("n_chars"),
        F.expr("concat(left(text, int(length(text) - length(text) div 4)), left(_head, int(length(text) div 4)))").alias("edited"),
    )
    rows = edited.withColumn("edited_sha256", F.sha2("edited", 256))
    found = written(simhash.fingerprints(rows, {"fingerprint": "text", "edited_fingerprint": "edited"}), "fingerprints")
    following = found.groupBy(F.col("_id").alias("_next")).agg(F.min("fingerprint").alias("_following"))
    sizes = found.groupBy(F.col("fingerprint").alias("stored")).count()
    asked = found.where(F.col("doc_id") % 100 == 0)
    near = (
        simhash.within_radius(asked, found)
        .join(sizes, "stored")
        .groupBy(F.col("query").alias("fingerprint"))
        .agg((F.sum("count") - 1).alias("_near"))
    )
    in_hex = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return (
        found.join(following, "_next")
        .join(near, "fingerprint", "left")
        .select(
            "doc_id", "n_chars", "edited_sha256",
            in_hex("fingerprint").alias("fingerprint"),
            in_hex("edited_fingerprint").alias("edited_fingerprint"),
            simhash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            simhash.likeness("fingerprint", "_following").alias("near_next"),
            F.when(F.col("doc_id") % 100 == 0, F.col("_near")).alias("near_documents"),
        )
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(documents.where(~held_out()))
    return language.label_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        F.col("found.language_score").alias("score"),
        F.col("found.language_spans").alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens laid out in training sequences of 2048."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack(documents).select(
        "doc_id",
        F.col("piece_start").alias("start"),
        F.col("piece_tokens").alias("length"),
        F.col("piece_crc32").alias("ids_crc32"),
        F.col("document_tokens").alias("doc_tokens"),
        "sequence_id",
        F.col("sequence_offset").alias("offset"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).withColumnRenamed("quality", "label")
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each record's payload."""
    folder = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.verify(warc.read_chunks(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where(F.col("id") % 20 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 three-word shingles with another member."""
    found = neardup.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    candidates = written(personal.find_candidates(documents).drop("text"), "personal-candidates")
    found = personal.classify(candidates, personal.fit_classifier(candidates))
    count = lambda kind: F.size(F.filter("strict_spans", lambda s: s["kind"] == personal.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in personal.KINDS],
        F.sha2(personal.written_spans("strict_spans"), 256).alias("base_sha256"),
        personal.written_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article on every web page, without its surroundings."""
    return wrappers.extract(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 directions in which the table varies most, in units of its spread there.

    ``deviation`` is null where the exact number doesn't fit a long.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    explained = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def documents_without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more have, as a digest of what stays."""
    kept = frequentlines.drop_frequent_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), least=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
