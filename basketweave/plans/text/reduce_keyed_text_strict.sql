WITH split AS (
  SELECT file_id, line_no, string_split(rtrim(raw_line, chr(9)), chr(9)) AS fields FROM keyed_lines
), records AS (
  SELECT file_id, line_no, fields[1] AS rec_key, fields[2] AS rec_value
  FROM split QUALIFY bool_and(len(fields) = 2) OVER (PARTITION BY file_id)
), changes AS (
  SELECT *, rec_key <> lag(rec_key) OVER (PARTITION BY file_id ORDER BY line_no) AS changed FROM records
), runs AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM changes
), kept AS (
  SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY file_id, run) <= 11
), ranked AS (
  -- In UTF-16 order, U+E000 to U+FFFF come after all other characters.
  SELECT *, row_number() OVER (
    PARTITION BY file_id, run
    ORDER BY regexp_replace(rec_value, '([\x{E000}-\x{FFFF}])', repeat(chr(1114111), 2) || '\1', 'g')
  ) AS place
  FROM kept
), pairs AS (
  SELECT file_id, run, a.rec_value AS x, b.rec_value AS y
  FROM ranked a JOIN ranked b USING (file_id, run)
  WHERE a.place < b.place
)
SELECT file_id, x, y FROM pairs
