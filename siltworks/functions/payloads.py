"""Strict JSON parsing of message payloads using only Spark's built-in parser.

A valid payload is exactly one JSON object in valid UTF-8. Field names are case-sensitive, unknown fields are
ignored, and duplicate keys resolve to the last value. Most messages are parsed once. Those in which Spark's
parser may have altered a value are reparsed on a slower fallback path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.planning import with_pushdown_barrier
from siltworks.functions.text import any_number_sql

# Maps each field to extract to its type name, or to the fields of a nested object.
JsonFields = Mapping[str, str | Mapping[str, str]]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    # The default locale parses the quoted amount "12,5" as 125. de-CH uses a decimal point and no comma separators.
    "locale": "de-CH",
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
_INITIAL_PARSE_SQL = "_frame.items[0]"


def decode_payload(payload: Column) -> Column:
    """Decode the payload bytes as a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def is_blank(payload: Column) -> Column:
    """Check whether the payload is null, empty or only ASCII whitespace."""
    return F.isnull(payload) | (
        F.btrim(payload.cast("string"), F.lit(" \t\n\v\f\r")) == ""
    )


def _build_struct_type(
    fields: JsonFields, type_mapper: Callable[[str], str] = str
) -> str:
    field_defs = (
        f"`{name}`:{type_mapper(field_type) if isinstance(field_type, str) else _build_struct_type(field_type, type_mapper)}"
        for name, field_type in fields.items()
    )
    return f"struct<{','.join(field_defs)}>"


def _parse_json_object(
    df: DataFrame, text: Column, object_type: str, message: Column
) -> DataFrame:
    """Add ``message`` where ``text`` is a single JSON object. It may reference the parsed result and ``_text``."""
    # Wrap the text in an outer object because from_json ignores trailing content after the first value.
    wrapped_sql = """concat('{"items":[', _text, '],"complete":true}')"""
    parsed_wrapper = F.from_json(
        F.expr(wrapped_sql),
        f"items array<{object_type}>, complete boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    # A corrupt record may be a syntax error or a type mismatch, and input with a bracket may close the wrapper early.
    # Scanning the keys resolves both cases, because the input cannot forge a sentinel key named after its own hash.
    wrapped_with_hash_sql = """concat('{"items":[', _text, '],"', md5(_text), '":0}')"""
    is_single_object = f"""
        _frame.complete AND size(_frame.items) = 1 AND get(_frame.items, 0) IS NOT NULL AND (
            _frame.fault IS NULL AND NOT contains(_text, ']')
            OR json_object_keys({wrapped_with_hash_sql}) <=> array('items', md5(_text))
        )
    """
    return (
        df.withColumn("_text", text)
        .withColumn("_frame", parsed_wrapper)
        .withColumn("_frame", with_pushdown_barrier("_frame"))
        .withColumn("message", F.when(F.expr(is_single_object), message))
        .select(*df.columns, with_pushdown_barrier("message").alias("message"))
    )


def with_variant_message(df: DataFrame, text: Column, fields: JsonFields) -> DataFrame:
    """Add a ``message`` struct of the fields as parsed by Spark, or null if ``text`` is not a single JSON object."""
    return _parse_json_object(
        df, text, _build_struct_type(fields), F.expr(_INITIAL_PARSE_SQL)
    )


def _struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def _raw_fields_sql(fields: JsonFields) -> str:
    """Build SQL that extracts fields from ``_text`` as strings, preserving numeric literals verbatim at any depth.

    Before parsing, numbers are wrapped in quotes and a marker that cannot occur in the input. Both are then stripped.
    """
    marker = "md5(_text)"
    prefix = f"""'"' || {marker}"""
    suffix = f"""{marker} || '"'"""

    def strip_markers(value: str, field_type: str | JsonFields) -> str:
        if isinstance(field_type, str):
            return f"replace(replace(replace({value}, {prefix}), {suffix}), {marker})"
        return _struct_sql(
            {
                name: strip_markers(f"{value}.`{name}`", nested_type)
                for name, nested_type in field_type.items()
            }
        )

    marked_sql = f"regexp_replace(_text, r'{_NEXT_NUMBER_PATTERN}', '$1' || {prefix} || '$2' || {suffix})"
    parsed_sql = f"from_json({marked_sql}, '{_build_struct_type(fields, lambda field_type: 'string')}')"
    return f"transform(array({parsed_sql}), sent -> {strip_markers('sent', fields)})[0]"


def with_text_message(
    df: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a ``message`` struct of string fields, or null if ``text`` is not a single JSON object.

    Spark parses unquoted decimals as doubles, which turns ``39.10`` into ``39.1``. Messages that may contain
    one are reparsed to preserve the original formatting of every value.
    """
    string_fields = dict.fromkeys(field_names, "string")
    message = F.expr(
        f"if(_text RLIKE r'{_LOSSY_NUMBER_PATTERN}', {_raw_fields_sql(string_fields)}, {_INITIAL_PARSE_SQL})"
    )
    return _parse_json_object(df, text, _build_struct_type(string_fields), message)


def _cast_variant_sql(variant_sql: str, data_type: str) -> str:
    cast_sql = f"try_cast({variant_sql} AS {data_type})"
    return (
        f"if(schema_of_variant({variant_sql}) = 'BIGINT', {cast_sql}, NULL)"
        if data_type.endswith("int")
        else cast_sql
    )


def cast_variant(variant_col: str, data_type: str) -> Column:
    """Cast a VARIANT column to a string or integer. Integer casts require an unquoted, in-range JSON integer."""
    return F.expr(_cast_variant_sql(variant_col, data_type))


def _cast_fields_sql(
    variant_struct: str, string_struct: str, fields: JsonFields
) -> str:
    """Build SQL that casts fields to their declared types: integers from VARIANT values, decimals from raw strings."""

    def cast_field(name: str, field_type: str | JsonFields) -> str:
        variant_sql = f"{variant_struct}.`{name}`"
        string_sql = f"{string_struct}.`{name}`"
        if isinstance(field_type, str):
            return (
                any_number_sql(string_sql, field_type)
                if field_type.startswith("decimal")
                else _cast_variant_sql(variant_sql, field_type)
            )
        # For duplicate keys, the parser keeps the last object even if a non-object value follows it.
        last_is_object = (
            f"startswith(from_json(_text, '`{name}` string').`{name}`, '{{')"
        )
        return f"if({variant_sql} IS NOT NULL AND {last_is_object}, {_cast_fields_sql(variant_sql, string_sql, field_type)}, NULL)"

    return _struct_sql(
        {name: cast_field(name, field_type) for name, field_type in fields.items()}
    )


def with_typed_message(df: DataFrame, text: Column, fields: JsonFields) -> DataFrame:
    """Add ``message`` with string, integer, decimal or VARIANT fields, or null if ``text`` is not a single JSON object.

    Integers must be unquoted, integral and in range. Decimals may be quoted and keep full precision. A type mismatch
    nulls only the affected field, and the message is reparsed field by field. Messages that are not plain ASCII are
    also reparsed, because Spark treats some non-ASCII characters in quoted amounts as digits or separators.
    """
    variant_schema = _build_struct_type(
        fields, lambda field_type: field_type if field_type == "string" else "variant"
    )
    raw_struct_sql = _struct_sql(
        {
            "variants": f"from_json(_text, '{variant_schema}')",
            "texts": _raw_fields_sql(fields),
        }
    )
    fallback_sql = f"transform(array({raw_struct_sql}), raw -> {_cast_fields_sql('raw.variants', 'raw.texts', fields)})[0]"
    use_fast_path = "_frame.fault IS NULL AND octet_length(_text) = length(_text) AND NOT contains(_text, char(92))"
    return _parse_json_object(
        df,
        text,
        _build_struct_type(fields),
        F.expr(f"if({use_fast_path}, {_INITIAL_PARSE_SQL}, {fallback_sql})"),
    )


def explode_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Explode each JSON object into one row per top-level field, with its ``field_name`` and ``json_type``."""
    # Prefix every string with "s" so that a value's JSON type can be inferred from its first character.
    tagged_json = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"')
    json_type = """
        CASE coalesce(left(json, 1), 'n')
            WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
        END
    """
    return (
        _parse_json_object(
            df, tagged_json, "map<string,string>", F.expr(_INITIAL_PARSE_SQL)
        )
        .withColumn("names_from_last", F.reverse(F.map_keys("message")))
        .selectExpr("*", "posexplode(message) AS (position, name, json)")
        .filter(
            "position = size(names_from_last) - array_position(names_from_last, name)"
        )
        .selectExpr(
            *df.columns, "substr(name, 2) AS field_name", f"{json_type} AS json_type"
        )
    )
