"""Web pages to WARC 1.1 archives and back, as a table of record chunks.

A payload is never handled as one record: it is cut into chunks, each a row with the
record's id and the chunk's number, and each chunk is a WARC record of its own (the
standard's segments: ``WARC-Segment-Number``, ``continuation``). So a reader or writer
holds one chunk at a time, however large the payload. Payloads that fit one chunk are plain records.

Files are written and read with Spark's text source, split at the line that begins a
record. A payload that holds this very line is cut inside it, so that the line never
occurs within a record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm.common import written
from fieldpulse.session import ensure_on_executors

# Code points of a payload in one chunk.
CHUNK = 1 << 20
# Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
# What a revisit record of this kind promises: the payload is the same, byte for byte.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = -(1 << 63)
_BEGIN = "WARC/1.1\r\n"
_BETWEEN = "\r\n\r\n" + _BEGIN


def repeated_payloads(pages: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """Pages whose payload is stored by another one (the largest page id that has it): _page, digest, stored_by.

    Only ids and digests are joined, so neither a common payload nor its text meets in one task.
    """
    digests = pages.where(F.octet_length("html") >= least_bytes).select(
        F.coalesce("page_id", F.lit(_NO_ID)).alias("_page"), F.sha1(F.col("html").cast("binary")).alias("digest")
    )
    shared = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("_pages"), F.max("_page").alias("stored_by")).where("_pages > 1")
    return digests.distinct().join(shared.drop("_pages"), "digest").where("_page != stored_by")


def _named_uuid(name: Column) -> Column:
    """A name-based UUID (version 5)."""
    h = F.sha1(name.cast("binary"))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), F.concat(F.lit("5"), h.substr(14, 3)), F.concat(F.lit("a"), h.substr(18, 3)), h.substr(21, 12))


def _cuts(text: Column, chunk: int) -> Column:
    """The text in pieces of at most ``chunk`` code points, none of which holds the line that begins a record."""
    # The line could also arise where a header ends and a chunk begins, so each of its first words is cut in two.
    parts = F.when(F.contains(text, F.lit(_BEGIN)), F.split(text, "(?<=WA)(?=RC/1\\.1\r\n)", -1)).otherwise(F.array(text))
    return F.flatten(
        F.transform(
            parts,
            lambda part: F.transform(
                F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length(part) - 1) / chunk).cast("int"))),
                lambda i: F.substring(part, i * chunk + 1, F.lit(chunk)),
            ),
        )
    )


def write_archives(pages: DataFrame, path: str, chunk: int = CHUNK, least_bytes: int = LEAST_SHARED) -> None:
    """Write one WARC record per page (page_id, url, html), in segments where it is long.

    A null html is an empty payload. Where several pages have one payload of at least
    ``least_bytes``, the page with the largest id is the response that stores it and the
    others are ``revisit`` records that refer to it; rows that repeat that id are responses too.
    Every record carries the length and SHA-1 of the whole payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    repeated = written(repeated_payloads(pages, least_bytes), "warc-repeated")
    rows = pages.withColumns(
        {
            "_page": F.coalesce("page_id", F.lit(_NO_ID)), "digest": F.sha1(F.col("html").cast("binary")),
            "_bytes": F.octet_length("html"), "_record": F.expr("uuid()"),
        }
    ).join(repeated, ["_page", "digest"], "left")
    revisit = F.col("stored_by").isNotNull()
    pieces = F.when(revisit, F.array(F.lit(""))).otherwise(_cuts(F.col("html"), chunk))
    chunks = rows.withColumn("_pieces", pieces).select(
        "page_id", "url", "digest", "_bytes", "_record", "stored_by", F.size("_pieces").alias("_of"), F.posexplode("_pieces").alias("_number", "_chunk")
    )
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    only = lambda condition, name, value: F.when(condition, line(name, value)).otherwise("")
    record_id = lambda uuid: F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))
    later, segment = F.col("_number") > 0, F.col("_number") + 1
    own = F.when(later, _named_uuid(F.concat("_record", F.lit(":"), segment))).otherwise(F.col("_record"))
    one_line = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat(
        line("WARC-Type", F.when(revisit, "revisit").when(later, "continuation").otherwise("response")),
        line("WARC-Record-ID", record_id(own)),
        line("WARC-Date", F.lit(written_at)),
        only(F.col("_of") > 1, "WARC-Segment-Number", segment),
        only(later, "WARC-Segment-Origin-ID", record_id(F.col("_record"))),
        only(later & (segment == F.col("_of")), "WARC-Segment-Total-Length", F.col("_bytes")),
        only(revisit, "WARC-Profile", F.lit(SAME_PAYLOAD)),
        only(F.col("url").isNotNull(), "WARC-Target-URI", one_line),
        only(F.col("page_id").isNotNull(), "Page-ID", F.col("page_id")),
        only(revisit, "Refers-To-Page-ID", F.col("stored_by")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Payload-Length", F.col("_bytes")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length("_chunk")),
    )
    record = F.concat(F.lit(_BEGIN), head, F.lit("\r\n"), F.col("_chunk"), F.lit("\r\n"))
    chunks.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives in a folder: one row per WARC record, with its header fields."""
    lines = spark.read.option("lineSep", _BETWEEN).text(path)
    value = F.when(F.startswith("value", F.lit(_BEGIN)), F.expr(f"substring(value, {len(_BEGIN) + 1})")).otherwise(F.col("value"))
    parts = lines.select(value.alias("_value")).select(
        F.concat(F.lit("\r\n"), F.expr("left(_value, locate('\\r\\n\\r\\n', _value) - 1)"), F.lit("\r\n")).alias("_head"),
        F.expr("substring(_value, locate('\\r\\n\\r\\n', _value) + 4)").alias("_body"),
    )
    field = lambda name: F.nullif(F.regexp_extract("_head", rf"\r\n{name}: ([^\r\n]*)\r\n", 1), F.lit(""))
    body = F.expr("decode(substring(encode(_body, 'UTF-8'), 1, int(_length)), 'UTF-8')")
    return parts.withColumn("_length", field("Content-Length").cast("long")).select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record_id"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk_number"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field("Page-ID").cast("long").alias("page_id"),
        field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        field("Payload-Length").cast("long").alias("payload_bytes"),
        F.substring(field("WARC-Payload-Digest"), 6, 40).alias("payload_digest"),
        F.when(F.octet_length("_body") == F.col("_length"), F.col("_body")).otherwise(body).alias("chunk"),
    )


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Length and SHA-1 of each record, updated chunk by chunk; the rows of a record follow one another."""
    current, digest, size = None, None, 0
    for pdf in batches:
        done = []
        for record, chunk in zip(pdf["record_id"], pdf["chunk"]):
            if record != current:
                if current is not None:
                    done.append((current, size, digest.hexdigest()))
                current, digest, size = record, hashlib.sha1(), 0
            data = chunk.encode()
            digest.update(data)
            size += len(data)
        yield pd.DataFrame(done, columns=["record_id", "read_bytes", "read_digest"])
    if current is not None:
        yield pd.DataFrame([(current, size, digest.hexdigest())], columns=["record_id", "read_bytes", "read_digest"])


def verify(chunks: DataFrame) -> DataFrame:
    """One row per record with the length and digest of the payload as read.

    Payloads in one chunk are digested where they are read. The chunks of longer ones are
    brought together in order and digested one after another, never joined. A ``revisit``
    has no payload of its own, so its stated length and digest stand.
    """
    ensure_on_executors(chunks.sparkSession)
    names = ["record_id", "record_type", "url", "page_id", "refers_to"]
    whole = F.octet_length("chunk") == F.col("payload_bytes")
    revisit = F.col("record_type") == "revisit"
    short = chunks.where((F.col("chunk_number") == 1) & (whole | revisit)).select(
        *names,
        F.when(revisit, F.col("payload_bytes")).otherwise(F.octet_length("chunk")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.sha1(F.col("chunk").cast("binary"))).alias("payload_digest"),
    )
    long = chunks.where(~whole & ~revisit)
    read = (
        long.select("record_id", "chunk_number", "chunk")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_number")
        .select("record_id", "chunk")
        .mapInPandas(_digests, "record_id string, read_bytes bigint, read_digest string")
    )
    first = long.where(F.col("chunk_number") == 1).select(*names)
    return short.unionByName(
        first.join(read, "record_id").select(*names, F.col("read_bytes").alias("payload_bytes"), F.col("read_digest").alias("payload_digest"))
    )
