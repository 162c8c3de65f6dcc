"""Copies of tables that are safe to share."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.functions.rules import SENSITIVE_TEXT_RULES
from fieldpulse.functions.values import col_of

# Rules whose matches are replaced, in this order.
MASKED = ("email", "phone")
BLOCK_BYTES = 64


def with_contacts_masked(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with each e-mail address in ``column`` as [email], then each phone number as [phone].

    The new columns ``emails`` and ``phones`` count the replacements, 0 for a null text.
    """
    patterns = dict(SENSITIVE_TEXT_RULES)
    for rule in MASKED:
        pattern = "(?iUd)" + patterns[rule]
        rows = rows.withColumn(f"{rule}s", F.coalesce(F.regexp_count(column, F.lit(pattern)), F.lit(0)).cast("long"))
        rows = rows.withColumn(column, F.regexp_replace(column, pattern, f"[{rule}]"))
    return rows


def masked_cells(masked: DataFrame, table: str, record_id: str, column: str) -> DataFrame:
    """The cells of a masked copy that differ from the original."""
    return masked.filter("emails + phones > 0").select(
        F.lit(table).alias("table_name"), F.col(record_id).alias("record_id"), F.lit(column).alias("column_name"),
        "emails", "phones", F.col(column).alias("masked_text"),
    )


def name_code(name: Column | str, secret: str) -> Column:
    """HMAC-SHA-256 of a name, in hex: equal for equal names, and no use to those who guess one without the secret."""
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    inside = F.unhex(F.sha2(F.concat(inner, col_of(name).cast("binary")), 256))
    return F.sha2(F.concat(outer, inside), 256)


def shareable_presence(three_w: DataFrame, secret: str) -> DataFrame:
    """Activities without e-mail addresses and coordinates, with a code for each contact's name."""
    return three_w.drop("contact_email", "latitude", "longitude").withColumn("contact_name", name_code("contact_name", secret))
