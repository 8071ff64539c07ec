"""DuckDB reference queries used to test :mod:`siltworks.streaming.upserts`."""

from siltworks.operators.change_records_sql import (
    LINE_COLUMNS,
    ORDER_LINE_CHANGES,
    YEAR_MONTH_COLUMNS,
)
from siltworks.plans.entry_tables_sql import (
    STORED_COLUMNS,
    latest_statements_sql,
    merged,
)

_LATEST_CHANGES = f"""
    SELECT * FROM {ORDER_LINE_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, sequence_number DESC) = 1
"""

APPLY_CHANGES_STREAM_SQL = f"""
WITH changes AS ({_LATEST_CHANGES}), full_load AS (
    SELECT * FROM change_file_rows WHERE op IS NULL AND line_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY written_at DESC, file_path DESC, row_no DESC) = 1
)
SELECT {LINE_COLUMNS}, {YEAR_MONTH_COLUMNS} FROM full_load ANTI JOIN changes USING (line_id)
UNION ALL
SELECT {LINE_COLUMNS}, {YEAR_MONTH_COLUMNS} FROM changes WHERE operation <> 'delete'
"""

MONTHLY_QUANTITY_STREAM_SQL = f"""
SELECT {YEAR_MONTH_COLUMNS}, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM ({_LATEST_CHANGES}) WHERE operation <> 'delete' GROUP BY ALL
"""

MERGE_ROWS_STREAM_SQL = (
    f"SELECT {STORED_COLUMNS} FROM {merged('entries', latest_statements_sql('merge'))}"
)
