"""Helpers for column bounds in file statistics: string truncation and base64 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUND_LENGTH = 16

_TRAILING_MAX_CODE_POINTS_PATTERN = r"\x{10FFFF}+\z"
_BEFORE_SURROGATES = 0xD7FF
_AFTER_SURROGATES = 0xE000
_BYTE_ORDER_MARK = "0000FEFF"


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a Unicode code point to a character. Spark's built-in ``chr`` wraps at 256."""
    return F.decode(
        F.unhex(F.concat(F.lit(_BYTE_ORDER_MARK), F.lpad(F.hex(code_point), 8, "0"))),
        "UTF-32",
    )


def truncate_lower_bound(min_value: Column, length: int = BOUND_LENGTH) -> Column:
    """Truncate ``min_value`` to a lower bound of at most ``length`` characters."""
    return F.substring(min_value, 1, length)


def short_upper_bound(greatest: Column, length: int = BOUND_LENGTH) -> Column:
    """Return an upper bound for ``greatest`` of at most ``length`` characters, or null if none exists.

    Longer strings are truncated, then the last character below the maximum code point is incremented.
    """
    prefix = F.regexp_replace(
        F.substring(greatest, 1, length), _TRAILING_MAX_CODE_POINTS_PATTERN, ""
    )
    last_code_point = F.ascii(F.substring(prefix, -1, 1))
    next_code_point = F.when(
        last_code_point == _BEFORE_SURROGATES, _AFTER_SURROGATES
    ).otherwise(last_code_point + 1)
    upper_bound = F.concat(
        F.left(prefix, F.length(prefix) - 1), _code_point_to_char(next_code_point)
    )
    return F.when(F.length(greatest) <= length, greatest).when(
        prefix != "", upper_bound
    )


def get_field_value(statistics: Column, field_id: int) -> Column:
    """Return the first value matching ``field_id`` in an array of ``(field_id, value)`` structs."""
    return F.get(F.filter(statistics, lambda entry: entry["field_id"] == field_id), 0)[
        "value"
    ]


def _try_decode_base64(text: Column) -> Column:
    is_valid = text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (F.length(text) % 4 == 0)
    return F.unbase64(F.when(is_valid, text))


def decode_text_bound(encoded: Column) -> Column:
    """Decode padded base64 as a UTF-8 string. Return null for invalid input."""
    return F.try_validate_utf8(_try_decode_base64(encoded).cast("string"))


def decode_integer_bound(encoded: Column) -> Column:
    """Decode padded base64 as a signed 4- or 8-byte little-endian integer. Return null for invalid input."""
    is_valid = encoded.rlike(r"\A(?:[A-Za-z0-9+/]{6}==|[A-Za-z0-9+/]{11}=)\z")
    little_endian = F.rpad(F.hex(F.unbase64(F.when(is_valid, encoded))), 16, "0")
    big_endian = F.regexp_replace(little_endian, "(..)" * 8, "$8$7$6$5$4$3$2$1")
    value = F.conv(big_endian, 16, -10).cast("bigint")
    return F.when(
        F.length(encoded) == 8, F.shiftright(F.shiftleft(value, 32), 32)
    ).otherwise(value)
