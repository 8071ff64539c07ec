"""DuckDB reference queries used to test :mod:`siltworks.plans.catalog_tables`."""

from siltworks.plans.entry_tables_sql import (
    INSERTED_ROWS,
    STORED_COLUMNS,
    merged,
    renamed,
    apply_deletes_sql,
)

CATALOG_TABLE_SETUP_SQL = f"""
SELECT 'located' AS table_name, {STORED_COLUMNS} FROM entries
UNION ALL SELECT 'located', {STORED_COLUMNS} FROM {INSERTED_ROWS}
UNION ALL SELECT 'copied', {STORED_COLUMNS} FROM entries
UNION ALL SELECT 'replaced', id, name, nullif(dt, ''), NULL FROM {INSERTED_ROWS}
UNION ALL SELECT 'replaced', 1, 'opening row', 'orders', NULL
"""

CATALOG_ROW_CHANGES_SQL = (
    f"SELECT {STORED_COLUMNS} FROM {apply_deletes_sql(renamed(merged('entries')))}"
)
