"""DuckDB reference queries that define the expected output of the corpus jobs with exact results."""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original FROM payloads
), decided AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits FROM compared
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN original END AS refers_to,
    true AS intact
FROM decided
"""
