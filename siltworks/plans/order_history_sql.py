"""DuckDB reference queries for testing :mod:`siltworks.plans.order_history`."""

from siltworks.operators.change_records_sql import LINE_COLUMNS, YEAR_MONTH_COLUMNS
from siltworks.schemas import ORDER_LINE_COLUMNS

_VALIDITY_PERIODS = """(
    SELECT *, op IS NOT DISTINCT FROM 'D' AS deletes,
        make_timestamp(epoch_us(written_at)) AS valid_from,
        lead(valid_from) OVER line AS valid_to,
        lead(if(deletes, 'delete', 'change')) OVER line AS ended_by,
        count(*) FILTER (NOT deletes) OVER line AS version
    FROM change_file_rows
    WINDOW line AS (PARTITION BY line_id ORDER BY written_at, file_path, row_no)
)"""
_VERSIONS = (
    f"(SELECT * FROM {_VALIDITY_PERIODS} WHERE line_id IS NOT NULL AND NOT deletes)"
)


def _state_as_of_sql(timestamp: str) -> str:
    return f"(SELECT * FROM {_VERSIONS} WHERE valid_from < '{timestamp}' AND coalesce(valid_to >= '{timestamp}', true))"


_CHANGED_COLUMNS = ", ".join(
    f"if(old.{column} IS DISTINCT FROM new.{column}, '{column}', NULL)"
    for column in sorted(ORDER_LINE_COLUMNS)
)

CURRENT_ORDER_LINES_SQL = f"SELECT {LINE_COLUMNS}, {YEAR_MONTH_COLUMNS} FROM {_VERSIONS} WHERE valid_to IS NULL"

ORDER_LINE_VERSIONS_SQL = (
    f"SELECT {LINE_COLUMNS}, version, valid_from, valid_to, ended_by FROM {_VERSIONS}"
)

ORDER_LINE_NET_CHANGES_SQL = f"""
SELECT coalesce(old.line_id, new.line_id) AS line_id,
    CASE WHEN old.line_id IS NULL THEN 'insert' WHEN new.line_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    if(change_type = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    old.quantity AS old_quantity, new.quantity AS new_quantity
FROM {_state_as_of_sql("2024-02-27")} AS old FULL JOIN {_state_as_of_sql("2024-03-02")} AS new ON old.line_id = new.line_id
WHERE changed_columns IS DISTINCT FROM ''
"""

ORDER_LINES_AS_OF_SQL = f"""
SELECT as_of_date, {YEAR_MONTH_COLUMNS}, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM (SELECT DISTINCT valid_from::DATE AS as_of_date FROM {_VALIDITY_PERIODS})
JOIN {_VERSIONS} ON valid_from::DATE <= as_of_date AND coalesce(valid_to::DATE > as_of_date, true)
GROUP BY ALL
"""

APPENDED_VERSUS_CURRENT_SQL = f"""
SELECT {YEAR_MONTH_COLUMNS}, count(*) AS appended_rows,
    count(*) FILTER (class = 'keyless') AS keyless_rows,
    count(*) FILTER (class = 'delete_marker') AS delete_marker_rows,
    count(*) FILTER (class = 'superseded') AS superseded_rows,
    count(*) FILTER (class = 'current') AS current_rows,
    coalesce(sum(quantity), 0)::BIGINT AS appended_quantity,
    coalesce(sum(quantity) FILTER (class = 'current'), 0)::BIGINT AS current_quantity
FROM (
    SELECT *, CASE
        WHEN line_id IS NULL THEN 'keyless'
        WHEN deletes THEN 'delete_marker'
        WHEN valid_to IS NOT NULL THEN 'superseded'
        ELSE 'current'
    END AS class
    FROM {_VALIDITY_PERIODS}
)
GROUP BY ALL
"""
