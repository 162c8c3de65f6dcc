"""Calendar quarters from the ways in which reporting periods are written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldpulse.functions.values import col_of, strip

MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def calendar_quarter(period: Column | str) -> Column:
    """``2025-Q3`` for a period such as '2025-Q3', 'q3 2025' or ' August 2025'; null for any other text."""
    text = F.lower(strip(col_of(period)))
    year_first, quarter_first = r"^([0-9]{4})-q([1-4])$", r"^q([1-4])\s+([0-9]{4})$"
    month_first = rf"^({'|'.join(MONTHS)})\s+([0-9]{{4}})$"
    part = lambda pattern, group: F.regexp_extract(text, pattern, group)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), part(month_first, 1))
    return (
        F.when(text.rlike(year_first), F.concat(part(year_first, 1), F.lit("-Q"), part(year_first, 2)))
        .when(text.rlike(quarter_first), F.concat(part(quarter_first, 2), F.lit("-Q"), part(quarter_first, 1)))
        .when(text.rlike(month_first), F.concat(part(month_first, 2), F.lit("-Q"), F.ceil(month / 3).cast("string")))
    )


def quarter_number(quarter: Column | str) -> Column:
    """Quarters since year 0, so that neighbours differ by 1, of a quarter written ``2025-Q3``."""
    text = col_of(quarter)
    return F.left(text, F.lit(4)).cast("int") * 4 + F.right(text, F.lit(1)).cast("int") - 1


def quarter_name(number: Column | str) -> Column:
    """The quarter with a ``quarter_number``, written ``2025-Q3``."""
    number = col_of(number)
    return F.concat(F.lpad(F.floor(number / 4).cast("string"), 4, "0"), F.lit("-Q"), (number % 4 + 1).cast("string"))


def quarter_end(number: Column | str) -> Column:
    """The first instant of the next quarter, in UTC."""
    following = col_of(number) + 1
    first_day = F.make_date(F.floor(following / 4).cast("int"), (following % 4 * 3 + 1).cast("int"), F.lit(1))
    return F.timestamp_seconds(F.unix_date(first_day).cast("long") * 86400)
