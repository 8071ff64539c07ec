"""DuckDB reference queries for testing :mod:`siltworks.plans.commit_reports`."""

COMMITS = "(SELECT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at) FROM commit_log)"
ENTRIES = "(SELECT DISTINCT *, partition_values.dt AS dt, partition_values.hh AS hh FROM commit_files)"
TABLE_ENTRIES = f"(SELECT * FROM {ENTRIES} JOIN {COMMITS} USING (snapshot_id))"

_IS_LATEST_FILE_ENTRY = """
    row_number() OVER (PARTITION BY table_name, file_path ORDER BY committed_at DESC, snapshot_id DESC) = 1
"""
_UNDELETED_FILES = f"""(
    SELECT * FROM {TABLE_ENTRIES} WHERE status IN (0, 1, 2)
    QUALIFY {_IS_LATEST_FILE_ENTRY} AND max(status) OVER (PARTITION BY table_name, file_path) < 2
)"""
_BASE64_PATTERN = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"


def _bound_bytes_sql(side: str, field_id: int) -> str:
    encoded = f"[pair.value FOR pair IN {side}_bounds IF pair.field_id = {field_id}][1]"
    return f"from_base64(if(regexp_full_match({encoded}, '{_BASE64_PATTERN}'), {encoded}, NULL))"


def _id_bound_sql(side: str) -> str:
    raw_bytes = _bound_bytes_sql(side, 1)
    unsigned = f"try_cast('0x' || array_to_string(list_reverse(regexp_extract_all(hex({raw_bytes}), '..')), '') AS UBIGINT)"
    sign_bit = f"CASE octet_length({raw_bytes}) WHEN 4 THEN {2**31}::HUGEINT WHEN 8 THEN {2**63}::HUGEINT END"
    return f"(({unsigned} + {sign_bit}) % (2 * {sign_bit}) - {sign_bit})::BIGINT"


_STATUS_TOTALS = ", ".join(
    f"coalesce(sum({measure}) FILTER (status = {status}), 0)::BIGINT AS {prefix}_{unit}"
    for prefix, status in (("added", 1), ("existing", 0), ("deleted", 2))
    for unit, measure in (
        ("files", "1"),
        ("records", "record_count"),
        ("bytes", "file_size_in_bytes"),
    )
)

COMMIT_CHANGE_SUMMARY_SQL = f"""
SELECT snapshot_id, table_name, parent_id, committed_at,
    if(bool_or(status = 2), 'overwrite', 'append') AS operation, {_STATUS_TOTALS},
    count(DISTINCT (dt, hh)) FILTER (status IN (1, 2)) AS changed_partition_count
FROM {COMMITS} LEFT JOIN {ENTRIES} USING (snapshot_id)
GROUP BY ALL
"""

COMMIT_PARTITION_RANGES_SQL = " UNION ALL ".join(f"""
    SELECT snapshot_id, '{field}' AS field_name, bool_or({field} IS NULL) AS contains_null,
        min({field}) AS lower_bound, max({field}) AS upper_bound
    FROM {ENTRIES} WHERE partition_values IS NOT NULL GROUP BY snapshot_id
    """ for field in ("dt", "hh"))

COLUMN_STORAGE_REPORT_SQL = f"""
WITH added AS (SELECT * FROM {TABLE_ENTRIES} WHERE status = 1), pairs AS (
    SELECT table_name, 'bytes' AS unit, unnest(column_sizes) AS pair FROM added
    UNION ALL SELECT table_name, 'values', unnest(value_counts) FROM added
    UNION ALL SELECT table_name, 'nulls', unnest(null_value_counts) FROM added
), totals AS (
    SELECT table_name, pair.field_id AS field_id,
        coalesce(sum(pair.value) FILTER (unit = 'bytes'), 0)::BIGINT AS stored_bytes,
        coalesce(sum(pair.value) FILTER (unit = 'values'), 0)::BIGINT AS value_count,
        coalesce(sum(pair.value) FILTER (unit = 'nulls'), 0)::BIGINT AS null_count
    FROM pairs WHERE pair.field_id IS NOT NULL GROUP BY ALL
)
SELECT *, stored_bytes / nullif(sum(stored_bytes) OVER (PARTITION BY table_name), 0) AS byte_share FROM totals
"""

DECODED_FILE_BOUNDS_SQL = f"""
SELECT snapshot_id, file_path, record_count, {_id_bound_sql("lower")} AS id_lower, {_id_bound_sql("upper")} AS id_upper,
    try(decode({_bound_bytes_sql("lower", 2)})) AS name_lower, try(decode({_bound_bytes_sql("upper", 2)})) AS name_upper
FROM {ENTRIES} WHERE status = 1
"""

ID_RANGE_OVERLAP_SQL = f"""
WITH files AS (SELECT table_name, {_id_bound_sql("lower")} AS low, {_id_bound_sql("upper")} AS high FROM {_UNDELETED_FILES}),
deepest AS (
    SELECT files.table_name, point, count(*) AS depth
    FROM (SELECT DISTINCT table_name, low AS point FROM files WHERE low <= high) AS starts
    JOIN files ON files.table_name = starts.table_name AND point BETWEEN low AND high
    GROUP BY files.table_name, point
    QUALIFY row_number() OVER (PARTITION BY files.table_name ORDER BY depth DESC, point) = 1
)
SELECT table_name, count(*) AS file_count, count(*) - count(*) FILTER (low <= high) AS unbounded_files,
    coalesce(max(depth), 0) AS max_overlap, max(point) AS worst_id
FROM files LEFT JOIN deepest USING (table_name) GROUP BY table_name
"""

SMALL_FILE_PARTITIONS_SQL = f"""
SELECT table_name, dt, hh, count(*) AS file_count, sum(record_count)::BIGINT AS total_records,
    sum(file_size_in_bytes)::BIGINT AS total_bytes, greatest(ceil(total_bytes / 536870912), 1)::BIGINT AS files_needed
FROM {_UNDELETED_FILES} GROUP BY table_name, dt, hh HAVING file_count > files_needed
"""

RECLAIMABLE_FILES_SQL = f"""
SELECT table_name, file_path, snapshot_id AS deleted_by, committed_at AS deleted_at, file_size_in_bytes
FROM (SELECT * FROM {TABLE_ENTRIES} QUALIFY {_IS_LATEST_FILE_ENTRY})
JOIN (SELECT table_name, max(committed_at) AS latest_at FROM {COMMITS} GROUP BY ALL) USING (table_name)
WHERE status = 2 AND committed_at < latest_at - INTERVAL 24 HOUR
"""
