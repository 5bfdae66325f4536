WITH stripped AS (
  SELECT file_id, line_no, regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM keyed_lines
), records AS (
  SELECT file_id, line_no, split_part(line, chr(9), 1) AS rec_key,
    substr(line, strpos(line, chr(9)) + 1) AS rec_value
  FROM stripped
  WHERE contains(line, chr(9))
), kept AS (
  SELECT * FROM records QUALIFY count(*) OVER (PARTITION BY rec_key) <= 10
), ranked AS (
  -- In UTF-16 order, U+E000 to U+FFFF come after all other characters.
  SELECT *, row_number() OVER (
    PARTITION BY rec_key
    ORDER BY regexp_replace(rec_value, '([\x{E000}-\x{FFFF}])', repeat(chr(1114111), 2) || '\1', 'g')
  ) AS place
  FROM kept
), pairs AS (
  SELECT rec_key, a.rec_value AS x, b.rec_value AS y
  FROM ranked a JOIN ranked b USING (rec_key)
  WHERE a.place < b.place
)
SELECT CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END AS pid1,
  CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS BIGINT) END AS pid2, count(*) AS cnt
FROM pairs WHERE pid1 IS NOT NULL GROUP BY ALL HAVING cnt > 1
