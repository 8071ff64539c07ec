"""DuckDB statements of the corpus queries whose whole result SQL can state. The tests compare the two."""

EXACT_COPIES_SQL = r"""
    SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = first(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS code_points,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents
    )
    WINDOW copies AS (
        PARTITION BY content ORDER BY code_points DESC, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
"""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                1 + ((('0x' || substr(digest, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)
            ]
            FOR place IN range(32)
        ], '') AS payload_digest,
        if(page_id = original, 'response', 'revisit') AS record_type,
        nullif(original, page_id) AS refers_to
    FROM (
        SELECT page_id, payload, sha1(payload) AS digest, min(page_id) OVER (PARTITION BY payload) AS original
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
"""
