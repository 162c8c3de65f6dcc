"""Corpus operators on small made-up rows, against brute force, round trips or known answers."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldpulse.llm import graph, language, mixing, neardup, neighbours, packing, personal, quality, simhash, warc, wrappers

DOCUMENTS = "doc_id long, text string, lang string, source string"
WORDS = ["river", "stone", "market", "signal", "garden", "window", "paper", "engine", "harbour", "letter", "candle", "valley"]


def text_of(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(3, 3)]
    found = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 30)}}


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_groups(rows, k, percent):
    sets = [shingles(t, k) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                label = [label[i] if x == label[j] else x for x in label]
    return {rows[i][0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i in range(len(rows))}


@pytest.mark.parametrize("block", [4000, 6])
def test_near_duplicates_equal_brute_force_in_one_block_or_many(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rows, base = [], text_of(1).split()
    for i in range(40):  # a chain of edits: neighbours are alike, the ends are not
        base[(i * 7) % 60] = f"new{i}"
        rows.append((i + 10, " ".join(base)))
    rows += [(100 + i, text_of(i + 50)) for i in range(10)] + [(200, text_of(50).upper()), (201, None), (202, ""), (203, " \t "), (204, "Two words"), (205, "two WORDS")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(df, 3, 80).collect()}
    assert found == brute_groups(rows, 3, 80)


def test_near_duplicates_of_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x")], "doc_id long, text string")
    found = sorted(neardup.near_duplicates(df).collect(), key=str)
    assert [r.component_id for r in found].count(1) == 3
    assert neardup.near_duplicates(df.limit(0)).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    near = lambda seed: text_of(seed, 200) + " changed"
    rows = [(1, text_of(1, 200)), (None, near(1)), (None, text_of(2, 200)), (None, near(2)), (None, text_of(3, 200)), (None, text_of(3, 200))]
    rows += [(7, text_of(4, 200)), (7, text_of(5, 200)), (8, near(5)), (5, near(4)), (9, text_of(6, 200)), (9, near(6))]
    docs = spark.createDataFrame([(i, t, "en", f"source {n}") for n, (i, t) in enumerate(rows)], DOCUMENTS)
    kept = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    group = {t: seed for seed in range(1, 7) for t in (text_of(seed, 200), near(seed))}
    found = sorted((group[r.text], r.doc_id or 0) for r in kept)
    assert found == [(1, 1), (2, 0), (3, 0), (4, 5), (5, 7), (6, 9)]


def test_fingerprints_follow_the_text(spark):
    base = text_of(3, 300)
    rows = [(1, base, base), (2, base, base + " more"), (3, base, text_of(4, 300)), (4, None, ""), (5, "word", "word"), (5, "word", "word")]
    df = spark.createDataFrame(rows, "doc_id long, one string, two string")
    found = simhash.fingerprints(df, {"a": "one", "b": "two"}).withColumn("near", simhash.likeness("a", "b")).orderBy("doc_id").collect()
    near = [r.near for r in found]
    assert len(found) == 6 and near[0] == near[3] == near[4] == 1.0 and near[1] > 0.9 and 0.25 < near[2] < 0.75


def test_block_tables_find_every_fingerprint_within_the_radius(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), d)) for v in values[:20] for d in (1, 3, 4)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")
    found = sorted(map(tuple, simhash.within_radius(df, df, 3).collect()))
    mask = (1 << 64) - 1
    assert found == sorted({(a, b) for a in signed for b in signed if ((a ^ b) & mask).bit_count() <= 3})


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i % 37), "en", ["b", "a", None, "c"][i % 4]) for i in range(400)] + [(900, None, "en", "a"), (901, "", "en", "empty")]
    found = mixing.mix(spark.createDataFrame(rows, DOCUMENTS)).collect()
    total, by = 0, {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        s = by.setdefault(r.source, [r.target, r.source_size, 0])
        s[2] += r.taken
        total += r.size
    assert len(found) == len(rows) and all(abs(t - n) <= 1 and t <= 2 * size for t, size, n in by.values())
    assert abs(sum(t for t, _, _ in by.values()) - 1.5 * total) < 1e-6 * total
    # Weights 3, 1, 2, 3, 1 by name with null last: a is heaviest and is cut to twice its size.
    assert by["a"][0] == 2 * by["a"][1]
    assert mixing.mix(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_rates_meet_targets_far_from_the_sizes(spark):
    times = [1e-40, 0.01, 1.0, 2.0, 100.0, 1e6]
    targets = spark.createDataFrame([(str(t), 10, 10 * t) for t in times], "source string, source_size long, target double")
    assert {r.source: r.rate for r in mixing.tilt(targets).collect()} == pytest.approx({str(t): t for t in times}, rel=1e-9, abs=0)


def test_packed_pieces_hold_every_token_once(spark):
    # Made-up texts: special-token names, runs of white space, an empty and a long one.
    texts = [None, "", "It's  two\n\n spaces ", "a <|endoftext|> b", "Ünï cödé 12345!!", "word " * 5000, *[text_of(i, 200) for i in range(20)]]
    df = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCUMENTS).repartition(2, "doc_id")
    rows = packing.pack(df).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    sequences, next_start = {}, dict.fromkeys(range(len(texts)), 0)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece_start)):
        piece = ids[r.doc_id][r.piece_start : r.piece_start + r.piece_tokens]
        assert r.piece_start == next_start[r.doc_id] and r.document_tokens == len(ids[r.doc_id])
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == r.piece_crc32
        next_start[r.doc_id] += r.piece_tokens
        sequences.setdefault(r.sequence_id, []).append((r.sequence_offset, r.piece_tokens))
    assert next_start == {i: len(x) for i, x in enumerate(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(map(len, ids)) // 2048 + 2


def test_personal_data_by_plain_patterns_and_by_votes(spark):
    # Made-up addresses and numbers, among them ones that fail their checks.
    text = (
        "Mail a@b@c.de or x.y@mail.example.com, host 10.1.2.3 not 300.1.1.1 or 1.2.3. Card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
        "é +49 (30) 1234567, call (017) 555-7713 or mail jo (at) example.com"
    )
    rows = [(1, text), (2, None), (3, ""), (4, "1" * 20000), (5, "a" * 30000 + "@"), (1, text)]
    found = personal.find_candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = personal.classify(found, personal.fit_classifier(found)).select(
        "doc_id", personal.written_spans("strict_spans").alias("strict"), "spans", "text", personal.masked("text", "spans").alias("masked")
    ).collect()
    first = next(r for r in spans if r.doc_id == 1)
    values = [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in first.strict.split(","))]
    assert values == ["b@c.de", "x.y@mail.example.com", "10.1.2.3", "4111 1111 1111 1111", "+49 (30) 1234567"]
    assert {text[s.start : s.end] for s in first.spans} - set(values) == {"(017) 555-7713", "jo (at) example.com"}
    assert first.masked.startswith("Mail a@<email> or <email>, host <ip> not") and first.masked.endswith("call <phone> or mail <email>")
    assert len(spans) == 6 and all(r.strict == "" and r.masked == r.text for r in spans if r.doc_id != 1)


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_archives_return_every_payload(spark, scratch_dir, chunk):
    # Made-up payloads, one of which holds the line that begins an archive record.
    long = "päge " * 300
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ny"
    pages = [(1, "http://a.example/", long), (2, None, long), (3, "http://b.example/", "short"), (4, "u", "short"), (5, "u", None), (6, "u", tricky), (7, "u", "\r\n\r\n"), (7, "u", "\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"{scratch_dir}/warc", chunk)
    found = warc.verify(warc.read_chunks(spark, f"{scratch_dir}/warc")).collect()
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found)
    body = lambda t: (t or "").encode()
    want = [(i, len(body(t)), hashlib.sha1(body(t)).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, _, t in pages]
    assert got == sorted(want)


def page(title: str, text: str, menu: str) -> str:
    return (
        f"<!doctype html><html><head><title>{title}</title><script>var a='<p>no</p>'</script></head><body class=has-sidebar><header>Site</header>"
        f"<div id='menu'><a href=/>{menu}</a></div><div class=wide><h2>{title}</h2><p>{text}<p>More &amp; <b>mo</b>re<br>end</div>"
        f"<div class='comments'><p>{'A long reader comment. ' * 20}</p></div><form>Subscribe</form><footer>Imprint</footer></body></html>"
    )


def test_main_text_without_surroundings(spark):
    rows = [(i, f"http://site.example/{i}", page(f"Title {i}", text_of(i, 30), f"m{i}")) for i in range(6)]
    rows += [(10, "http://one.example/", "<p>a</p>b<scr"), (11, None, None), (12, "http://deep.example", "<div>" * 3000 + "deep")]
    found = {r.page_id: r.main_text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == f"Title 3 {text_of(3, 30)} More & more end"
    assert (found[10], found[11], found[12]) == ("a b", "", "deep")


@pytest.mark.parametrize(
    "opening, closing",
    [
        ('<div class="page has-sidebar">', "</div>"),
        ('<article class="post comments-open">', "</article>"),
        ("<form action=/>", "</form>"),
        ('<form><div class="page has-sidebar"><article class="post comments-open">', "</article></div></form>"),
        ('<div class="search"><main>', "</main></div>"),
    ],
)
def test_marks_on_what_surrounds_the_whole_article_do_not_hide_it(opening, closing):
    beside = "<nav>Home</nav><div class=sidebar>Popular</div>"
    comments = f"<section class=comments><article class=comment>{'A long reader comment. ' * 40}</article></section>"
    html = f"<body class=comments-open>{opening}{beside}<h1>Title</h1><p>{text_of(1, 30)}</p>{comments}{closing}<footer>Imprint</footer></body>"
    assert wrappers.main_text(html, None) == f"Title {text_of(1, 30)}"
    other = html.replace("Title", "Other").replace(text_of(1, 30), text_of(2, 30))
    path = wrappers.article_path(wrappers.merge(*[wrappers._folded(wrappers.parse(h)[0]) for h in (html, other)]))
    assert wrappers.main_text(html, path) == f"Title {text_of(1, 30)}"


@pytest.mark.parametrize(
    "body",
    [
        "<section id=intro><p>{0}</p></section><section id=background><h2>Background</h2><p>{1}</p><p>{2}</p></section>",
        "<div><p>{0}</p><p>{1}</p><ul><li>{2}</li><li>{3}</li></ul></div>",
        "<div><div><p>{0}</p></div><blockquote><p>{1}</p></blockquote><table><tr><td>{2}<td>{3}</table></div>",
        "<table><tr><td><p>{0}</p><ol><li>{1}</ol></td></tr></table>",
        "<div><h2>Summary</h2><p>{0}</p></div>",
    ],
)
def test_pages_without_a_named_article_keep_all_its_parts(spark, body):
    texts = [[text_of(10 * i + k, 5 + 9 * k) for k in range(4)] for i in range(4)]
    page = "<body><nav>Home</nav>{}<div class=sidebar><p>{}</p></div><footer>Imprint</footer></body>"
    rows = [(i, f"http://plain.example/{i}", page.format(body.format(*t), text_of(90 + i, 9))) for i, t in enumerate(texts)]
    rows.append((4, "http://single.example/", rows[0][2]))
    found = {r.page_id: r.main_text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = [" ".join(re.sub("<[^>]*>", " ", body.format(*t)).split()) for t in texts]
    assert [found[i] for i in range(5)] == [*wanted, wanted[0]]


def test_repeated_groups_fold_and_missing_parts_become_optional():
    one, two = (wrappers._folded(wrappers.parse(h)[0]) for h in ("<dl><dt>a<dd>b<dt>c<dd>d</dl><hr>", "<dl><dt>a<dd>b</dl><section>x</section>"))
    assert [p["label"] for p in one["parts"][0]["parts"]] == ["dt", "dd"] and one["parts"][0]["parts"][0]["repeated"]
    both = wrappers.merge(one, two)
    assert [(p["label"], bool(p.get("optional"))) for p in both["parts"]] == [("dl", False), ("section", True)]


def test_languages_by_script_and_spans(spark):
    # Made-up sentences in two Latin-script languages and one in Cyrillic.
    english, german = "the house and the garden with water through this", "das haus und der garten mit wasser durch diese straße"
    rows = [(i, english, "en", "s") for i in range(5)] + [(10 + i, german, "de", "s") for i in range(5)] + [(20, "дом и сад", "ru", "s"), (21, None, "en", "s"), (22, "x", None, "s")]
    model = language.fit_languages(spark.createDataFrame(rows, DOCUMENTS))
    assert model.languages == ["de", "en", "ru"]
    mixed = f"{english}. {german} {german}"
    asked = spark.createDataFrame([(1, mixed), (2, "сад"), (3, None), (4, "12 !?"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in language.label_languages(asked, model).collect()}
    assert [s.language for s in found[1].language_spans] == ["en", "de"]
    assert mixed[found[1].language_spans[0].start : found[1].language_spans[0].end] == english
    assert found[1].language == "de" and 0.5 < found[1].language_score < 1
    assert found[2].language == "ru" and {found[i].language for i in (3, 4, 5)} == {"und"}


def test_quality_learns_from_labels(spark):
    rows = [(i, text_of(i) if i % 3 else " ".join(f"{w}***" for w in text_of(i).split())) for i in range(150)]
    documents = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(1, 1), (None, 0), (500, None)], "doc_id long, label int")
    found = {r.doc_id: r.quality_score for r in quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()}
    assert len(found) == 152 and found[500] == found[501]
    assert min(found[i] for i in range(100, 150) if i % 3) > max(found[i] for i in range(100, 150) if not i % 3)
    assert {r.quality_score for r in quality.score_quality(documents, quality.fit_quality(documents, labels.limit(0))).collect()} == {0.5}


def test_neighbours_reach_nine_tenths_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16)) * 2
    data = centres[rng.integers(12, size=1500)] + rng.normal(size=(1500, 16))
    data[:200] = data[0]  # a third of a partition is one vector: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (5, data[5].tolist())]
    df = spark.createDataFrame([*rows, *odd], "id long, vector array<double>")
    monkeypatch.setattr(neighbours, "SAMPLE", 1000)
    found = {}
    for r in neighbours.nearest(df, df.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        scores = (data * data[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        assert len(found[q]) == 10 and found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in found[q]} & set(best))
    assert len(found) == 75 and hits >= 0.9 * 750


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(4)
    copied, asked = rng.normal(size=(3, 64)), rng.normal(size=(256, 64))
    rows = [(i, copied[i % 3].tolist()) for i in range(901)]
    queries = [(10_000 + i, v.tolist()) for i, v in enumerate(asked)]
    vectors, queries = (spark.createDataFrame(r, "id long, vector array<double>") for r in (rows, queries))
    found = {r.query_id: r.ids for r in neighbours.nearest(vectors, queries, 20).groupBy("query_id").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()}
    nearest = (asked @ copied.T).argmax(axis=1)
    assert found == {10_000 + i: list(range(n, n + 60, 3)) for i, n in enumerate(nearest)}
