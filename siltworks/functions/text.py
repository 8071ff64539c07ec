"""String column helpers for building keys and parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(13,4)"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A *+(?:{pattern}) *+\z"


def _parse_matching_number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(
        text.rlike(_anchor_pattern(pattern)), F.trim(text).try_cast(data_type)
    )


def record_key(first: Column, second: Column) -> Column:
    """Build the composite key ``first#second``. Return null if either part is null."""
    return F.concat(first.cast("string"), F.lit("#"), second.cast("string"))


def quantity_number(text: Column) -> Column:
    """Parse a trade quantity of up to nine digits."""
    return _parse_matching_number(text, "[0-9]{1,9}", "int")


def price_number(text: Column) -> Column:
    """Parse a trade price with up to nine integer digits and four decimal places."""
    return _parse_matching_number(text, r"[0-9]{1,9}(?:\.[0-9]{1,4})?", PRICE_TYPE)


def any_number(text: Column) -> Column:
    """Parse an ASCII number in decimal or scientific notation. Literals such as ``NaN`` return null."""
    return _parse_matching_number(text, _NUMBER_PATTERN, "double")


def any_number_sql(text: str, data_type: str) -> str:
    """Build the SQL equivalent of :func:`any_number` for any numeric type."""
    return f"if({text} RLIKE r'{_anchor_pattern(_NUMBER_PATTERN)}', try_cast(trim({text}) AS {data_type}), NULL)"


def numeric_plus(left: Column, right: Column) -> Column:
    """Add two string columns numerically, like SQL's ``+``. Return null unless the sum is a finite number."""
    total = any_number(left) + any_number(right)
    return F.when(F.abs(total) < float("inf"), total)


def folder_name(text: Column) -> Column:
    """Return a filesystem-safe directory name: ``text`` if it is a simple identifier, otherwise its hash."""
    is_safe = text.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_$-]{0,127}\z")
    return F.when(is_safe, text).otherwise(F.concat(F.lit("~"), F.sha2(text, 256)))


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path such as ``_metadata.file_path``, preserving plus signs."""
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
