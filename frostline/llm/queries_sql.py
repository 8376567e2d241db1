"""DuckDB SQL equivalents of the queries in :mod:`frostline.llm.queries` that can be fully expressed in SQL."""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW best_first AS (PARTITION BY content ORDER BY n_points DESC, doc_id NULLS LAST)"""

JACCARD_JOIN = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 4], ' ')
                                  FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]) AS shingles
    FROM split),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other)
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, len(shingles) AS n_shingles FROM sets)
JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""
