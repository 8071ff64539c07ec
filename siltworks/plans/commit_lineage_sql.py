"""DuckDB reference queries used to test :mod:`siltworks.plans.commit_lineage`."""

from siltworks.plans.commit_reports_sql import ENTRIES

SNAPSHOT_LINEAGE_TOTALS_SQL = f"""
WITH RECURSIVE commits AS (
    SELECT child.snapshot_id, parent.snapshot_id AS parent_id
    FROM commit_log AS child LEFT JOIN commit_log AS parent ON parent.snapshot_id = child.parent_id
), changes AS (
    SELECT snapshot_id, parent_id, sum(sign) AS files,
        coalesce(sum(sign * record_count), 0) AS records, coalesce(sum(sign * file_size_in_bytes), 0) AS bytes
    FROM (
        SELECT *,
            CASE WHEN status = 1 OR status = 0 AND parent_id IS NULL THEN 1 WHEN status = 2 THEN -1 ELSE 0 END AS sign
        FROM commits LEFT JOIN {ENTRIES} USING (snapshot_id)
    )
    GROUP BY ALL
), chain AS (
    SELECT snapshot_id, snapshot_id AS root_id, 0::BIGINT AS depth, files, records, bytes
    FROM changes WHERE parent_id IS NULL
    UNION ALL
    SELECT child.snapshot_id, root_id, depth + 1,
        chain.files + child.files, chain.records + child.records, chain.bytes + child.bytes
    FROM chain JOIN changes AS child ON child.parent_id = chain.snapshot_id
)
SELECT snapshot_id, table_name, root_id, depth,
    files::BIGINT AS total_data_files, records::BIGINT AS total_records, bytes::BIGINT AS total_files_size
FROM commit_log LEFT JOIN chain USING (snapshot_id)
"""

CURRENT_SNAPSHOT_FILES_SQL = f"""
WITH RECURSIVE heads AS (
    SELECT * FROM commit_log
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) = 1
), lineage AS (
    SELECT table_name, snapshot_id, parent_id, [snapshot_id] AS visited FROM heads
    UNION ALL
    SELECT parent.table_name, parent.snapshot_id, parent.parent_id, list_append(visited, parent.snapshot_id)
    FROM lineage JOIN commit_log AS parent
        ON parent.snapshot_id = lineage.parent_id AND parent.table_name = lineage.table_name
    WHERE NOT list_contains(visited, parent.snapshot_id)
)
SELECT table_name, file_path, snapshot_id AS listed_by, len(visited) - 1 AS commits_ago,
    record_count, file_size_in_bytes
FROM lineage JOIN {ENTRIES} USING (snapshot_id)
WHERE status IN (0, 1, 2)
QUALIFY row_number() OVER (PARTITION BY table_name, file_path ORDER BY commits_ago) = 1 AND status <> 2
"""
