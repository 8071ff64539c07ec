"""DuckDB reference queries for testing :mod:`siltworks.plans.entry_tables`."""

from siltworks.functions.payloads_sql import NUMBER_PATTERN, parse_number_sql

STORED_COLUMNS = "id, name, nullif(dt, '') AS dt, nullif(hh, '') AS hh"
INSERTED_ROWS = "(SELECT id, name, dt, hh FROM entry_statements WHERE kind = 'insert')"


def latest_statements_sql(kind: str) -> str:
    return f"""(
        SELECT id, name, dt, hh FROM entry_statements WHERE kind = '{kind}' AND id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY statement_id DESC) = 1
    )"""


MERGE_SOURCE = f"""(
    FROM {latest_statements_sql("merge")}
    UNION ALL SELECT id, name, dt, hh FROM entry_statements WHERE kind = 'merge' AND id IS NULL
)"""


def merged(table: str, source: str = MERGE_SOURCE) -> str:
    return f"""(
        SELECT old.* FROM {table} AS old ANTI JOIN {source} AS new USING (id)
        UNION ALL SELECT new.* FROM {source} AS new LEFT JOIN {table} AS old ON old.id = new.id
    )"""


def renamed(table: str) -> str:
    return f"""(
        SELECT old.id, if(new.id IS NULL, old.name, new.name) AS name, old.dt, old.hh
        FROM {table} AS old LEFT JOIN {latest_statements_sql("update")} AS new ON old.id = new.id
    )"""


def apply_deletes_sql(table: str) -> str:
    return f"(SELECT old.* FROM {table} AS old ANTI JOIN {latest_statements_sql('delete')} USING (id))"


_WITH_INSERTS = f"(SELECT id, name, dt, hh FROM entries UNION ALL FROM {INSERTED_ROWS})"

TABLE_CHANGE_SESSION_SQL = (
    f"SELECT {STORED_COLUMNS} FROM {apply_deletes_sql(renamed(merged(_WITH_INSERTS)))}"
)

EXTERNAL_TABLE_SESSION_SQL = (
    f"SELECT {STORED_COLUMNS} FROM {renamed(apply_deletes_sql(_WITH_INSERTS))}"
)

MERGE_UPSERT_SQL = f"SELECT {STORED_COLUMNS} FROM {merged('entries')}"

MERGE_CHANGE_FEED_SQL = f"""
SELECT id, name, dt, hh, sum(sign)::BIGINT AS copies
FROM (SELECT *, 1 AS sign FROM ({MERGE_UPSERT_SQL}) UNION ALL SELECT {STORED_COLUMNS}, -1 FROM entries)
GROUP BY ALL HAVING copies <> 0
"""

UPDATE_NUMERIC_TEXT_SQL = f"""
SELECT id, dt, hh,
    if(dt = '2024-02-26', NULL, name) AS kept_name,
    if(dt = '2024-02-26' AND isfinite(total), total, NULL) AS new_number
FROM (
    SELECT {STORED_COLUMNS},
        {parse_number_sql("name", NUMBER_PATTERN, "DOUBLE")} + {parse_number_sql("hh", NUMBER_PATTERN, "DOUBLE")} AS total
    FROM entries
)
"""

NORMALIZE_PARTITION_VALUES_SQL = rf"""
SELECT id, name,
    if(year(real_day) >= 1, strftime(real_day, '%Y-%m-%d'), dt) AS dt,
    if(real_hour <= 23, lpad(real_hour::VARCHAR, 2, '0'), hh) AS hh
FROM (
    SELECT {STORED_COLUMNS},
        CASE
            WHEN regexp_full_match(dt, ' *\d{{4}}-\d\d-\d\d *') THEN try_strptime(trim(dt), '%Y-%m-%d')
            WHEN regexp_full_match(dt, ' *\d{{4}}/\d\d/\d\d *') THEN try_strptime(trim(dt), '%Y/%m/%d')
            WHEN regexp_full_match(dt, ' *\d\d-[A-Za-z]{{3}}-\d{{4}} *') THEN try_strptime(trim(dt), '%d-%b-%Y')
        END AS real_day,
        {parse_number_sql("hh", "[0-9]{1,2}", "INTEGER")} AS real_hour
    FROM entries
)
"""

LOOKUP_ROWS_BY_ID_SQL = f"""
SELECT {STORED_COLUMNS} FROM entries
WHERE id = (SELECT id FROM entries WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)
"""

REPLACE_TABLE_AND_INSERT_SQL = (
    "SELECT p_partkey AS id, p_name AS data, nullif(p_type, '') AS category FROM part"
)

CREATE_TABLE_FROM_RANGE_SQL = "SELECT row_number() OVER () - 1 AS id FROM entries"

# The write history columns that do not depend on file layout or wall-clock time.
WRITE_EFFECTS_SQL = f"""
WITH stored AS (SELECT {STORED_COLUMNS} FROM {_WITH_INSERTS}), affected AS (
    SELECT 1 AS sequence_number, {STORED_COLUMNS}, 1 AS growth FROM entries
    UNION ALL SELECT 2, {STORED_COLUMNS}, 1 FROM {INSERTED_ROWS}
    UNION ALL SELECT 3, *, 0 FROM stored SEMI JOIN {latest_statements_sql("update")} USING (id)
    UNION ALL SELECT 4, *, -1 FROM stored SEMI JOIN {latest_statements_sql("delete")} USING (id)
)
SELECT sequence_number, nullif(sequence_number - 1, 0) AS parent_sequence,
    if(sequence_number <= 2, 'append', 'overwrite') AS operation,
    count(growth) AS affected_rows,
    count(DISTINCT (dt, hh)) FILTER (growth IS NOT NULL) AS changed_partition_count,
    (sum(coalesce(sum(growth), 0)) OVER (ORDER BY sequence_number))::BIGINT AS total_records
FROM (VALUES (1), (2), (3), (4)) AS writes(sequence_number) LEFT JOIN affected USING (sequence_number)
GROUP BY sequence_number
"""
