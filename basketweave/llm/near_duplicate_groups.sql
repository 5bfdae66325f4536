WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
  FROM texts WHERE len(words) > 0
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT a.doc_id AS one, b.doc_id AS other
  FROM sized a JOIN sized b USING (shingle)
  GROUP BY one, other, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
  SELECT doc_id, doc_id AS reached FROM texts
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
