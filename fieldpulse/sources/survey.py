"""Landed survey-platform pages: submissions flattened into rows, forms and questions.

A page holds ``results``, an array of submission structs whose field names carry group
prefixes such as ``group_svc/indicator``. Flattening is schema-driven: nested structs
become dotted names, arrays stay arrays, and each name is cut to the part after its
last '/'; when two names collide the first in field order is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fieldpulse.functions.values import num, strip


def _leaves(struct: StructType, prefix: str = ""):
    for f in struct.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            yield from _leaves(f.dataType, f"{name}.")
        else:
            yield name, f.dataType


def _ref(path: str):
    # Back-quote each dotted segment: names hold '/' and other characters.
    return F.col(".".join(f"`{p}`" for p in path.split(".")))


def flatten_submissions(pages: DataFrame) -> DataFrame:
    """One row per submission with flattened, prefix-free column names.

    The page's ``form_uid``, ``page_no`` and ``fetched_at`` are kept as
    ``_form_uid``, ``_page_no`` and ``_fetched_at``, its place on the page as ``_place``.
    """
    element = pages.schema["results"].dataType.elementType
    subs = pages.select(
        F.col("form_uid").alias("_form_uid"),
        F.col("page_no").alias("_page_no"),
        F.col("fetched_at").alias("_fetched_at"),
        F.posexplode("results").alias("_place", "s"),
    )
    seen, cols = {"_form_uid", "_page_no", "_fetched_at", "_place"}, []
    for path, _ in _leaves(element):
        short = path.split("/")[-1]
        if short in seen:
            continue
        seen.add(short)
        cols.append(_ref(f"s.{path}").alias(short))
    return subs.select("_form_uid", "_page_no", "_fetched_at", "_place", *cols)


def latest_submissions(flat: DataFrame) -> DataFrame:
    """One row per submission uuid, the one fetched last, with ``_revision`` to compare it with other fetches.

    Of those fetched together the last one counts, by page, form and place on the page. Submissions
    without a uuid can't be told apart and are left out.
    """
    revision = F.struct(F.col("_fetched_at").alias("fetched_at"), F.col("_page_no").alias("page_no"), F.col("_form_uid").alias("form_uid"), F.col("_place").alias("place"))
    known = flat.filter(F.col("_uuid").isNotNull()).withColumn("_revision", revision)
    newest = Window.partitionBy("_uuid").orderBy(F.col("_revision").desc())
    return known.withColumn("_age", F.row_number().over(newest)).filter("_age = 1").drop("_age")


def survey_to_indicators(flat: DataFrame, mapping: dict[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Submissions in the standard indicator shape, measures coerced (unreadable is 0), then the columns in ``keep``."""
    m = {"indicator_name": "indicator", "sector": "sector", "target": "target",
         "achieved": "achieved", "location": "admin1", "submitted": "_submission_time"}
    m.update(mapping or {})
    missing = [r for r in ("indicator_name", "sector", "target", "achieved") if m[r] not in flat.columns]
    if missing:
        raise ValueError(f"survey rows lack the columns for roles {missing}")
    return flat.select(
        F.col("_uuid").alias("submission_uuid"),
        F.col("_form_uid").alias("form_uid"),
        F.col("_id").alias("submission_id"),
        F.col(f"`{m['indicator_name']}`").alias("indicator_name"),
        F.col(f"`{m['sector']}`").alias("sector"),
        num(F.col(f"`{m['target']}`")).alias("target"),
        num(F.col(f"`{m['achieved']}`")).alias("achieved"),
        F.col(f"`{m['location']}`").alias("location"),
        F.col(f"`{m['submitted']}`").alias("submitted"),
        *keep,
    )


def survey_forms(pages: DataFrame) -> DataFrame:
    """Forms seen in the landed pages: uid, name, submission count, last modified."""
    subs = pages.select("form_uid", "fetched_at", F.explode_outer("results").alias("s"))
    return subs.groupBy("form_uid").agg(
        F.count("s").alias("submission_count"),
        F.coalesce(F.max("s._submission_time"), F.lit("")).alias("date_modified"),
    ).select(
        F.col("form_uid").alias("uid"),
        F.col("form_uid").alias("name"),
        F.col("submission_count").cast("bigint").alias("submission_count"),
        "date_modified",
        F.lit("survey").alias("asset_type"),
    )


def _question_type(dtype) -> str:
    if isinstance(dtype, ArrayType):
        return "repeat" if isinstance(dtype.elementType, StructType) else "geopoint"
    return "text"


def survey_questions(pages: DataFrame) -> DataFrame:
    """Questions answered per form: name, label (its group) and type.

    Metadata fields (leading '_', ``start``, ``end``, ``meta/...``) are left out, as are
    group markers; only questions with at least one answer in the form's pages appear.
    """
    element = pages.schema["results"].dataType.elementType
    questions = []
    for path, dtype in _leaves(element):
        name = path.split("/")[-1]
        if path.startswith("_") or path in ("start", "end") or path.startswith("meta/"):
            continue
        label = path.rsplit("/", 1)[0] if "/" in path else ""
        questions.append((path, name, label, _question_type(dtype)))
    subs = pages.select("form_uid", F.explode("results").alias("s"))
    answered = F.array_compact(
        F.array(
            *[
                F.when(_ref(f"s.{p}").isNotNull(), F.struct(F.lit(n).alias("name"), F.lit(lbl).alias("label"), F.lit(t).alias("type"), F.lit(i).alias("ordinal")))
                for i, (p, n, lbl, t) in enumerate(questions)
            ]
        )
    )
    found = subs.select("form_uid", F.explode(answered).alias("q")).distinct()
    return found.select("form_uid", "q.ordinal", "q.name", "q.label", "q.type")


def forms_from_assets(assets: DataFrame) -> DataFrame:
    """Survey forms of an account from a landed asset listing page (``results`` array):
    assets of type survey with uid, name, submission count (0 when absent) and modified
    date ('' when absent)."""
    items = assets.select(F.explode("results").alias("a"))
    return items.filter(F.col("a.asset_type") == "survey").select(
        F.col("a.uid").alias("uid"),
        F.col("a.name").alias("name"),
        F.coalesce(F.col("a.deployment__submission_count"), F.lit(0)).cast("bigint").alias("submission_count"),
        F.coalesce(F.col("a.date_modified"), F.lit("")).alias("date_modified"),
    )


# Survey items that are structure, not questions.
NON_QUESTIONS = ("begin_group", "end_group", "note")


def questions_from_form(forms: DataFrame) -> DataFrame:
    """Questions of landed form definitions (``content.survey`` items): position, name,
    first label and type, skipping group markers and notes."""
    items = forms.select("*", F.posexplode("content.survey").alias("position", "q"))
    keep = ~F.coalesce(F.col("q.type").isin(*NON_QUESTIONS), F.lit(False))
    return items.filter(keep).select(
        *[c for c in forms.columns if c != "content"],
        "position",
        F.col("q.name").alias("name"),
        F.try_element_at(F.col("q.label"), F.lit(1)).alias("label"),
        F.col("q.type").alias("type"),
    )


AGE_GROUPS = ((5, "0-4"), (18, "5-17"), (60, "18-59"))


def household_members(latest: DataFrame) -> DataFrame:
    """One row per person in the households of ``latest_submissions``, with place, sex and age group.

    ``person`` is the person's place in the household's list. Sex and age that can't be read are 'unknown'.
    """
    people = latest.select(
        F.col("_uuid").alias("submission_uuid"), F.col("admin1").alias("location"), F.posexplode("`household.members`").alias("person", "m")
    ).filter(F.col("m").isNotNull())
    sex, age = F.lower(strip("m.member_sex")), strip("m.member_age")
    group = F.lit("60+")
    for below, name in reversed(AGE_GROUPS):
        group = F.when(age.try_cast("decimal(38,0)") < below, name).otherwise(group)
    return people.select(
        "submission_uuid", "person", "location",
        F.when(sex.isin("f", "female"), "female").when(sex.isin("m", "male"), "male").otherwise("unknown").alias("sex"),
        F.when(age.rlike(r"^[0-9]+\z"), group).otherwise("unknown").alias("age_group"),
    )


def people_by_place(people: DataFrame) -> DataFrame:
    """Persons, and households with at least one of them, per place, sex and age group."""
    return people.groupBy("location", "sex", "age_group").agg(
        F.count(F.lit(1)).alias("people"), F.count_distinct("submission_uuid").alias("households")
    )
