"""The fields that WARC 1.1 asks for, in whole, segmented and revisit records."""

import re
from uuid import UUID

from pyspark.sql import functions as F

from fieldpulse.llm import warc


def test_fields_of_every_record(spark, scratch_dir):
    pages = [(1, "http://a.example/", "long " * 300), (2, "http://b.example/", "long " * 300), (3, None, "short"), (None, "u", "long " * 300), (5, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"{scratch_dir}/warc", chunk=400)
    text = b"".join(r.content for r in spark.read.format("binaryFile").load(f"{scratch_dir}/warc/part-*").collect()).decode()
    records = []
    while text:
        head, text = text.split("\r\n\r\n", 1)
        version, *lines = head.split("\r\n")
        assert version == "WARC/1.1"
        fields = dict(line.split(": ", 1) for line in lines)
        body = text.encode()[: int(fields["Content-Length"])]
        text = text.encode()[len(body) :].decode()
        assert text.startswith("\r\n\r\n")
        text = text[4:]
        records.append(fields | {"body": body})
    by_id = {r["WARC-Record-ID"]: r for r in records}
    assert len(by_id) == len(records) == 8
    for r in records:
        assert UUID(re.fullmatch(r"<urn:uuid:(.*)>", r["WARC-Record-ID"])[1]).variant == "specified in RFC 4122"
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r["WARC-Date"])
        assert ("WARC-Segment-Origin-ID" in r) == (r["WARC-Type"] == "continuation")
        assert ("WARC-Profile" in r) == (r["WARC-Type"] == "revisit")
    segments = sorted((r for r in records if "WARC-Segment-Number" in r), key=lambda r: int(r["WARC-Segment-Number"]))
    assert [r["WARC-Segment-Number"] for r in segments] == ["1", "2", "3", "4"]
    assert {by_id[r["WARC-Segment-Origin-ID"]]["WARC-Type"] for r in segments[1:]} == {"response"}
    assert [r.get("WARC-Segment-Total-Length") for r in segments] == [None, None, None, "1500"]
    assert b"".join(r["body"] for r in segments).decode() == pages[1][2]
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.verify(warc.read_chunks(spark, f"{scratch_dir}/warc")).where(F.col("url").isNotNull()).collect()}
    assert found == {1: ("revisit", 2), 2: ("response", None), None: ("revisit", 2), 5: ("response", None)}
