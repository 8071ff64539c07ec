"""Payload parsing rules in DuckDB SQL, used to build the reference queries that tests compare job output against."""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_NONSTANDARD_JSON_PATTERN = r",\s*[}\]]|(?i:nan|inf)"


def messages(table: str, payload_col: str) -> str:
    """Build a subquery that adds ``payload``, decoded ``text`` and ``message`` (null unless a valid JSON object)."""
    return f"""(
        SELECT *, CASE
            WHEN NOT json_valid(text) THEN NULL
            WHEN regexp_matches(regexp_replace(text, '{_JSON_STRING_PATTERN}', '0', 'g'), '{_NONSTANDARD_JSON_PATTERN}') THEN NULL
            WHEN json_type(text) = 'OBJECT' THEN text::JSON
        END AS message
        FROM (
            SELECT * EXCLUDE ({payload_col}) REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
                {payload_col} AS payload, try(decode({payload_col})) AS text
            FROM {table}
        )
    )"""


def member(json_expr: str, key: str) -> str:
    """Build SQL that extracts a field as JSON, using the last value for duplicate keys."""
    return f"list_reverse(json_extract({json_expr}, '$.*'))[list_position(list_reverse(json_keys({json_expr})), '{key}')]"


def extract_json_string(json_expr: str, key: str) -> str:
    return f"({member(json_expr, key)} ->> '$')"


def extract_json_integer(json_expr: str, key: str, data_type: str = "bigint") -> str:
    return f"try_cast(regexp_extract({member(json_expr, key)}::VARCHAR, '^-?[0-9]+$') AS {data_type})"


def parse_number_sql(text: str, pattern: str, data_type: str) -> str:
    return f"try_cast(regexp_extract({text}, '^ *({pattern}) *$', 1) AS {data_type})"


IS_BLANK = (
    r"(payload IS NULL OR coalesce(regexp_full_match(text, '[ \t\n\v\f\r]*'), false))"
)
NUMBER_PATTERN = "[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
