"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([words[i + 1:i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one)
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(found) AS component_id,
       doc_id = min(found) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

ARCHIVED_PAGES = """
WITH sized AS (
    SELECT *, strlen(coalesce(html, '')) AS payload_bytes,
           max(page_id) OVER (PARTITION BY html) AS largest,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest AS is_revisit
    FROM pages)
SELECT page_id, payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, largest, NULL) AS refers_to
FROM sized"""
