"""Reference SQL (DuckDB dialect) defining expected query results. Written for readability and used by the tests."""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_four AS shingle
    FROM words
    WINDOW next_four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), elements AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM elements AS one JOIN elements AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""
