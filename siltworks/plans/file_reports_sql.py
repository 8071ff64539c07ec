"""DuckDB reference queries for testing :mod:`siltworks.plans.file_reports`."""

from siltworks.plans.entry_tables_sql import INSERTED_ROWS, STORED_COLUMNS
from siltworks.schemas import ENTRY_COLUMNS

_FILE_ROWS = f"""(
    SELECT 1 AS write_no, {STORED_COLUMNS} FROM entries UNION ALL SELECT 2, {STORED_COLUMNS} FROM {INSERTED_ROWS}
)"""

FILE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT write_no, dt, hh, '{column}' AS column_name, count(*) AS value_count,
        count(*) - count({column}) AS null_count,
        min({column})::VARCHAR AS lower_bound, max({column})::VARCHAR AS upper_bound
    FROM {_FILE_ROWS} GROUP BY write_no, dt, hh
    """ for column in ENTRY_COLUMNS)

TRUNCATED_TEXT_BOUNDS_SQL = f"""
SELECT write_no, dt, hh, least_name[:16] AS lower_bound,
    CASE
        WHEN length(greatest_name) <= 16 THEN greatest_name
        WHEN stem <> '' THEN stem[:length(stem) - 1] || chr(if(unicode(stem[-1]) = 55295, 57344, unicode(stem[-1]) + 1))
    END AS upper_bound,
    coalesce(length(greatest_name) > 16, false) AS upper_cut
FROM (
    SELECT write_no, dt, hh, min(name) AS least_name, max(name) AS greatest_name,
        rtrim(max(name)[:16], chr(1114111)) AS stem
    FROM {_FILE_ROWS} GROUP BY ALL
)
"""

# The inventory and totals columns that do not depend on file naming or encoding.
FILE_ROW_COUNTS_SQL = f"""
SELECT write_no, dt, hh, 'PARQUET' AS file_format, count(*) AS record_count FROM {_FILE_ROWS} GROUP BY ALL
"""

TABLE_COUNTS_AND_RANGES_SQL = f"""
SELECT count(*) AS total_records,
    count(DISTINCT (write_no, dt, hh)) AS total_data_files, count(DISTINCT (dt, hh)) AS partition_count,
    min(dt) AS dt_lower, max(dt) AS dt_upper, count(dt) < count(*) AS dt_contains_null,
    min(hh) AS hh_lower, max(hh) AS hh_upper, count(hh) < count(*) AS hh_contains_null
FROM {_FILE_ROWS}
"""
