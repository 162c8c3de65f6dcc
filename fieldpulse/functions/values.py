"""Column expressions for dirty landed values.

Everything here is a native Spark expression, so it stays inside whole-stage code
generation. Numbers arrive as spreadsheet cell text; these helpers decide what counts
as missing, what counts as a number, and how percentages are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet readers treat as an empty cell (exact match, no trimming).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# A plain decimal numeral (ASCII digits, optional sign, optional point, optional
# exponent) with white space allowed around it. It is matched on the untrimmed cell and
# fails at the first character that cannot belong to a numeral, so long text is
# rejected without being trimmed first.
NUMERAL_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_missing(c: Column | str) -> Column:
    """True when the cell is null or exactly one of the missing tokens."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The cell text, or null when it is missing."""
    c = col_of(c)
    return F.when(~is_missing(c), c)


def is_numeral(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal numeral; null stays null."""
    return col_of(c).rlike(NUMERAL_PATTERN)


def parse_numeral(c: Column | str) -> Column:
    """The value of a trimmed plain decimal numeral, else null.

    The pattern guard matters: Spark's own cast accepts suffixes such as ``12d``. Only
    cells that pass it are trimmed and cast.
    """
    return F.when(is_numeral(c), strip(c).try_cast("double"))


def num(c: Column | str) -> Column:
    """Coerce cell text to a number; missing or unreadable text gives 0."""
    return F.coalesce(parse_numeral(c), F.lit(0.0))


def num_value(c: Column | str) -> Column:
    """Coerce an already numeric column: null and NaN give 0."""
    c = col_of(c).cast("double")
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def round_agg(x: Column) -> Column:
    """Round to 1 decimal by rounding the double ``x*10`` to an integer, ties to even."""
    return F.rint(x * 10) / 10


def round_row(x: Column) -> Column:
    """Round to 1 decimal from the exact value of the double ``x``, exact ties to even.

    ``x*10`` can land on a half exactly although the true product is a little above or
    below it. ``e`` recovers the exact error of that product (both subtractions are exact
    by Sterbenz's lemma); when the rounded product sits on a half and the error is not
    zero, the true value lies on the side the error points to.
    """
    y = x * 10
    e = x * 2 - (y - x * 8)
    on_half = F.abs(y - F.rint(y)) == 0.5
    return F.when(on_half & (e != 0), (y + F.signum(e) * 0.5) / 10).otherwise(F.rint(y) / 10)


def round_row3(x: Column) -> Column:
    """Round to 3 decimals from the exact value of the double ``x``, exact ties to even.

    Same idea as :func:`round_row` with ``1000 = 1024 - 16 - 8``: every partial product is
    a power-of-two multiple of ``x`` and every step of the error sum is exact.
    """
    y = x * 1000
    e = -(((y - x * 1024) + x * 16) + x * 8)
    on_half = F.abs(y - F.rint(y)) == 0.5
    return F.when(on_half & (e != 0), (y + F.signum(e) * 0.5) / 1000).otherwise(F.rint(y) / 1000)


def round_whole(x: Column) -> Column:
    """Round to a whole number from the exact double, exact ties to even."""
    return F.rint(x)


def ratio(numer: Column, denom: Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(numer.cast("double"), denom.cast("double"))


def achievement_status(pct: Column) -> Column:
    """Three-band indicator status from a percent of target."""
    return (
        F.when(pct >= 100, F.lit("Met/Exceeded"))
        .when(pct >= 80, F.lit("On Track"))
        .otherwise(F.lit("Off Track"))
    )


def group_status(total_target: Column, total_achieved: Column, pct: Column) -> Column:
    """Status of a group: a zero target is met when anything was achieved."""
    return F.when(
        total_target == 0,
        F.when(total_achieved > 0, F.lit("Met/Exceeded")).otherwise(F.lit("Off Track")),
    ).otherwise(achievement_status(pct))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that is 0 rather than null when every value is null."""
    c = col_of(c)
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def text_bytes(c: Column | str) -> Column:
    """UTF-8 byte length of a text cell, 0 when null."""
    return F.coalesce(F.octet_length(col_of(c)), F.lit(0))
