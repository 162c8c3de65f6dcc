"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns give spans that always count. Looser patterns (an address with "(at)", a phone
number without its country code) give further candidates, which are judged by weak
supervision. Five labelers vote on every span, strict ones included: the pattern it came
from, a gazetteer, telling and misleading words before it, and its punctuation. Expectation
maximisation over the vote patterns estimates how reliable each labeler is, and a logistic
classifier trained on the resulting probabilities decides on the candidates.

Everything that touches texts is a column expression; the model is fitted on the counts of
vote patterns, of which there are at most ``4 * 3**5`` whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A match starts where a run of its characters starts, or where the last match ended: starts
# inside a run can't succeed where its beginning failed, and trying them takes quadratic time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9+(./-])(?<![0-9+][ -])(?:\(0?[0-9]{2,4}\) ?|0[0-9]{2,4}[ /-])[0-9]{3,4}[ -][0-9]{3,4}(?![0-9./-])",
}
_HINTS = {("email", True): "@", ("phone", True): "+", ("email", False): "at"}

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Top-level domains that are common or reserved for examples; country domains have two letters.
_DOMAINS = "com|net|org|edu|gov|int|info|biz|io|example|[a-z]{2}"
# First digits of country calling codes, and of the large card issuers.
_CALLING = r"\+?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[235689][0-9]{2})"
_ISSUERS = "(?:4|5[1-5]|2[2-7]|3[47]|3[068]|6)"
# Words that often stand before each kind of personal data, and before numbers that are none.
_BEFORE = {
    "email": "mail|contact|write|reach|address",
    "ip": "ip|host|address|login|server|client",
    "card": "card|visa|master|credit|debit|payment",
    "phone": "phone|tel|call|mobile|cell|fax|contact|whatsapp",
}
_MISLEADING = "version|isbn|issn|order|invoice|build|serial|chapter|section|page|ref"
# Spans of one text that are handled at once.
_GROUP = 100
_CONTEXT = 24
_SPAN = "array<struct<start: int, kind: int, end: int, votes: array<int>>>"
VOTERS = 5


def luhn(number: Column) -> Column:
    """Whether the digits of ``number`` pass the Luhn check."""
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))
    value = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, i: total
        + F.element_at(
            F.when(i % 2 == 0, F.array(*[F.lit(2 * d - 9 * (d > 4)) for d in range(10)])).otherwise(F.array(*[F.lit(d) for d in range(10)])),
            F.substring(digits, i, F.lit(1)).cast("int") + 1,
        ),
    )
    return value % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    if kind == "ip":
        return F.rlike(value, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
    if kind == "card":
        return F.when(digits.between(14, 19), luhn(value)).otherwise(False)
    return digits.between(10, 15) if kind == "phone" else F.lit(True)


def _votes(kind: str, strict: bool, value: Column, before: Column) -> Column:
    """1 for personal, 0 against, 2 for no opinion."""
    known = {
        "email": rf"(?i)(?:\.|dot[)\]] ?)(?:{_DOMAINS})$",
        "ip": r"^(?!0|127\.|255\.)",
        "card": f"^{_ISSUERS}",
        "phone": f"^{_CALLING}" if strict else r"^\(?0",
    }[kind]
    grouped = {"email": r"[A-Za-z]", "ip": r"^[1-9]", "card": r"^[0-9]{4}([ -]?)[0-9]{4}\1", "phone": r"[ ()-]"}[kind]
    yes = lambda test, otherwise: F.when(test, F.lit(1)).otherwise(F.lit(otherwise))
    return F.array(
        yes(F.lit(strict), 2),
        yes(F.rlike(value, F.lit(known)), 0),
        yes(F.rlike(before, F.lit(rf"(?i)\b(?:{_BEFORE[kind]})")), 2),
        F.when(F.rlike(before, F.lit(rf"(?i)\b(?:{_MISLEADING})")), 0).otherwise(2),
        yes(F.rlike(value, F.lit(grouped)), 0),
    )


def _in_groups(items: Column) -> Column:
    """An array in groups of up to ``_GROUP``: what is built item by item is copied each time, so it must stay short."""
    groups = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _GROUP).cast("int"))
    return F.when(F.size(items) > 0, F.transform(groups, lambda i: F.slice(items, i * _GROUP + 1, F.lit(_GROUP))))


def _spans(matches: str, kind: str, strict: bool) -> Column:
    """Places of the ``matches``, from the lengths of the texts between them."""
    none = F.array().cast(_SPAN)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        before = F.right(x["gap"], F.lit(_CONTEXT))
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
            _votes(kind, strict, x["value"], before).alias("votes"),
        )
        kept = F.when(_valid(kind, x["value"]), F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    def add_group(state: Column, group: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("spans"))
        return F.aggregate(
            group, start, add, lambda done: F.struct(done["at"].alias("at"), F.concat(state["groups"], F.array(done["spans"])).alias("groups"))
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("groups"))
    return F.coalesce(F.flatten(F.aggregate(_in_groups(F.col(matches)), start, add_group)["groups"]), none)


def find_candidates(documents: DataFrame) -> DataFrame:
    """All rows and columns with ``strict_spans`` and ``loose_spans``: start, kind, end (exclusive) and votes.

    Places count code points from 0; a null text counts as empty. Columns of these names are replaced.
    """
    patterns = [(k, True, p) for k, p in STRICT.items()] + [(k, False, p) for k, p in LOOSE.items()]
    text = F.coalesce("text", F.lit(""))
    columns, matches, merged = {}, {}, {True: [], False: []}
    for n, (kind, strict, pattern) in enumerate(patterns):
        hint = _HINTS.get((kind, strict))
        worth = F.contains(text, F.lit(hint)) if hint else F.rlike(text, F.lit("[0-9]"))
        columns[f"_found{n}"] = F.when(worth, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        columns[f"_gaps{n}"] = F.when(worth, F.split(text, pattern, -1))
        both = F.arrays_zip(F.col(f"_found{n}").alias("value"), F.col(f"_gaps{n}").alias("gap"))
        matches[f"_matches{n}"] = F.filter(both, lambda x: x["value"].isNotNull())
        merged[strict].append(_spans(f"_matches{n}", kind, strict))
    spans = {"strict_spans": F.array_sort(F.concat(*merged[True])), "loose_spans": F.array_sort(F.concat(*merged[False]))}
    return documents.withColumns(columns).withColumns(matches).withColumns(spans).drop(*columns, *matches)


def _features(kind: int, votes) -> list[int]:
    return [1, *[int(kind == k) for k in range(len(KINDS))], *[int(v == 1) for v in votes], *[int(v == 0) for v in votes]]


def fit_classifier(candidates: DataFrame, rounds: int = 50) -> list[float]:
    """Weights of the span classifier, from the votes on all spans of ``candidates``.

    With no spans at all every weight is 0, and nothing is added.
    """
    span = F.explode(F.concat("strict_spans", "loose_spans")).alias("s")
    rows = candidates.select(span).groupBy("s.kind", "s.votes").count().collect()  # at most 4 * 3**5 vote patterns
    patterns = sorted((r["kind"], tuple(r["votes"]), r["count"]) for r in rows)
    if not patterns:
        return [0.0] * len(_features(0, [2] * VOTERS))
    # Start from the balance of votes, then estimate reliabilities and probabilities in turn.
    true = [min(0.95, max(0.05, (1 + votes.count(1)) / (2 + votes.count(1) + votes.count(0)))) for _, votes, _ in patterns]
    for _ in range(rounds):
        share, chance = {}, {}
        for real in (0, 1):
            weight = [n * (p if real else 1 - p) for (_, _, n), p in zip(patterns, true)]
            share[real] = (sum(weight) + 1) / (sum(n for *_, n in patterns) + 2)
            for voter in range(VOTERS):
                for vote in (0, 1):
                    # Labelers are taken to be right more often than wrong: eight votes in ten before any data.
                    prior = 8.0 if vote == real else 2.0
                    cast = sum(w for w, (_, votes, _) in zip(weight, patterns) if votes[voter] != 2)
                    same = sum(w for w, (_, votes, _) in zip(weight, patterns) if votes[voter] == vote)
                    chance[real, voter, vote] = (same + prior) / (cast + 10)
        odds = [
            math.log(share[1] / share[0]) + sum(math.log(chance[1, i, v] / chance[0, i, v]) for i, v in enumerate(votes) if v != 2)
            for _, votes, _ in patterns
        ]
        true = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds]
    features = [_features(kind, votes) for kind, votes, _ in patterns]
    # Every pattern weighs by the root of its count, so that frequent ones don't drown the rest.
    sizes = [math.sqrt(n) for *_, n in patterns]
    weights = [0.0] * len(features[0])
    for _ in range(2000):
        slope = [0.01 * w for w in weights]
        for x, p, n in zip(features, true, sizes):
            miss = n / sum(sizes) * (1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x)))) - p)
            slope = [s + miss * f for s, f in zip(slope, x)]
        weights = [w - 0.5 * s for w, s in zip(weights, slope)]
    return weights


def classify(candidates: DataFrame, weights: list[float]) -> DataFrame:
    """Adds ``spans``: the strict spans, and the loose ones that the classifier takes and no strict span overlaps."""
    def likely(span: Column) -> Column:
        kinds = [span["kind"] == k for k in range(len(KINDS))]
        votes = [span["votes"][i] == v for v in (1, 0) for i in range(VOTERS)]
        return sum((F.when(test, w).otherwise(0.0) for test, w in zip([*kinds, *votes], weights[1:])), F.lit(weights[0])) > 0

    def apart(span: Column) -> Column:
        return ~F.exists("strict_spans", lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))

    taken = F.filter("loose_spans", lambda s: likely(s) & apart(s))
    return candidates.withColumn("spans", F.array_sort(F.concat("strict_spans", taken)))


def written_spans(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind, such as ``<email>``; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def add_group(state: Column, group: Column) -> Column:
        # Finding a place in a text takes as long as the text before it, so each group has a part of its own.
        first = state["at"]
        until = F.greatest(first, F.array_max(F.transform(group, lambda s: s["end"])))
        part = F.substring(F.col(text), first + 1, until - first)

        def add(inner: Column, s: Column) -> Column:
            gap = F.substring(inner["part"], inner["at"] - first + 1, F.greatest(F.lit(0), s["start"] - inner["at"]))
            name = F.when(s["start"] >= inner["at"], F.element_at(names, s["kind"] + 1)).otherwise("")
            return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), inner["part"].alias("part"), F.concat(inner["out"], gap, name).alias("out"))

        start = F.struct(first.alias("at"), part.alias("part"), F.lit("").alias("out"))
        return F.aggregate(
            group, start, add, lambda done: F.struct(done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out"))
        )

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substring(F.col(text), state["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(_in_groups(F.col(spans)), start, add_group, finish)).otherwise(F.col(text))
