WITH records AS (
  SELECT file_id, line_no, TRY_CAST(split_part(raw_line, chr(9), 1) AS INT)::BIGINT AS basket_key,
    split_part(raw_line, chr(9), 2) AS rec_value
  FROM keyed_lines
  WHERE regexp_full_match(split_part(raw_line, chr(9), 1), '\+?[0-9]+')
    AND basket_key IS NOT NULL AND rec_value <> ''
), kept AS (
  SELECT * FROM records
  WINDOW basket AS (PARTITION BY basket_key)
  QUALIFY row_number() OVER (basket ORDER BY file_id, line_no)
    > count(*) OVER basket - count(*) OVER basket % 11
), ranked AS (
  -- In UTF-16 order, U+E000 to U+FFFF come after all other characters.
  SELECT *, row_number() OVER (
    PARTITION BY basket_key
    ORDER BY regexp_replace(rec_value, '([\x{E000}-\x{FFFF}])', repeat(chr(1114111), 2) || '\1', 'g')
  ) AS place
  FROM kept
), pairs AS (
  SELECT basket_key, a.rec_value AS x, b.rec_value AS y
  FROM ranked a JOIN ranked b USING (basket_key)
  WHERE a.place < b.place
)
SELECT basket_key, x, y FROM pairs
