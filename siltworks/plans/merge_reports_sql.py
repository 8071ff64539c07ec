"""DuckDB reference queries for testing :mod:`siltworks.plans.merge_reports`."""

from siltworks.plans.entry_tables_sql import MERGE_SOURCE, STORED_COLUMNS

MERGE_MATCH_REPORT_SQL = """
SELECT id, sum(in_target)::BIGINT AS target_rows, sum(1 - in_target)::BIGINT AS source_rows,
    CASE
        WHEN id IS NULL THEN 'no_key'
        WHEN source_rows = 0 THEN 'keep'
        WHEN target_rows = 0 THEN 'insert'
        WHEN source_rows = 1 THEN 'update'
        ELSE 'conflict'
    END AS outcome
FROM (SELECT id, 1 AS in_target FROM entries UNION ALL SELECT id, 0 FROM entry_statements WHERE kind = 'merge')
GROUP BY id
"""

MERGE_PARTITION_IMPACT_SQL = f"""
WITH old AS (SELECT {STORED_COLUMNS} FROM entries), new AS (SELECT {STORED_COLUMNS} FROM {MERGE_SOURCE}),
matches AS (
    SELECT old.dt, old.hh, new.dt AS new_dt, new.hh AS new_hh,
        old.dt IS DISTINCT FROM new.dt OR old.hh IS DISTINCT FROM new.hh AS moves
    FROM old JOIN new USING (id)
), flows AS (
    SELECT dt, hh, 'before' AS kind FROM old
    UNION ALL SELECT dt, hh, if(moves, 'out', 'updated') FROM matches
    UNION ALL SELECT new_dt, new_hh, 'in' FROM matches WHERE moves
    UNION ALL SELECT dt, hh, 'inserted' FROM new ANTI JOIN old USING (id)
)
SELECT dt, hh,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'updated') AS rows_updated,
    count(*) FILTER (kind = 'out') AS rows_moved_out,
    count(*) FILTER (kind = 'in') AS rows_moved_in,
    count(*) FILTER (kind = 'inserted') AS rows_inserted,
    rows_before - rows_moved_out + rows_moved_in + rows_inserted AS rows_after,
    CASE
        WHEN rows_before = 0 THEN 'created'
        WHEN rows_after = 0 THEN 'emptied'
        WHEN count(*) = rows_before THEN 'untouched'
        ELSE 'rewritten'
    END AS fate
FROM flows GROUP BY dt, hh
"""

# Applies each id's statements sequentially to the list of rows with that id.
STATEMENT_LOG_REPLAY_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT id, kind, {{name: name, dt: dt, hh: hh}} AS given,
        row_number() OVER (PARTITION BY id ORDER BY statement_id) AS step
    FROM entry_statements WHERE id IS NOT NULL
), held AS (
    SELECT id, list({{name: name, dt: dt, hh: hh}}) AS held_rows FROM entries WHERE id IS NOT NULL GROUP BY id
), replay AS (
    SELECT id, 0::BIGINT AS step, coalesce(held_rows, []) AS held_rows
    FROM held FULL JOIN (SELECT DISTINCT id FROM steps) USING (id)
    UNION ALL
    SELECT steps.id, steps.step,
        CASE
            WHEN kind = 'insert' OR kind = 'merge' AND len(held_rows) = 0 THEN list_append(held_rows, given)
            WHEN kind = 'merge' THEN [given FOR entry IN held_rows]
            WHEN kind = 'update' THEN [{{name: given.name, dt: entry.dt, hh: entry.hh}} FOR entry IN held_rows]
            WHEN kind = 'delete' THEN []
            ELSE held_rows
        END
    FROM replay JOIN steps ON steps.id = replay.id AND steps.step = replay.step + 1
)
SELECT {STORED_COLUMNS} FROM (
    SELECT id, unnest(arg_max(held_rows, step), recursive := true) FROM replay GROUP BY id
    UNION ALL SELECT id, name, dt, hh FROM entries WHERE id IS NULL
    UNION ALL SELECT id, name, dt, hh FROM entry_statements WHERE id IS NULL AND kind IN ('insert', 'merge')
)
"""
