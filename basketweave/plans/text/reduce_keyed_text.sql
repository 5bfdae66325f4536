WITH stripped AS (
  SELECT file_id, line_no, regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM keyed_lines
), records AS (
  SELECT file_id, line_no, split_part(line, chr(9), 1) AS rec_key,
    substr(line, strpos(line, chr(9)) + 1) AS rec_value
  FROM stripped
  WHERE contains(line, chr(9))
), changes AS (
  SELECT *, rec_key <> lag(rec_key) OVER (PARTITION BY file_id ORDER BY line_no) AS changed FROM records
), runs AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM changes
), kept AS (
  SELECT * FROM runs
  WINDOW basket AS (PARTITION BY file_id, run)
  QUALIFY row_number() OVER (basket ORDER BY line_no)
    > count(*) OVER basket - count(*) OVER basket % 11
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
