WITH records AS (
  SELECT file_id, line_no, TRY_CAST(split_part(raw_line, chr(9), 1) AS INT)::BIGINT AS basket_key,
    split_part(raw_line, chr(9), 2) AS rec_value
  FROM keyed_lines
  WHERE regexp_full_match(split_part(raw_line, chr(9), 1), '\+?[0-9]+')
    AND basket_key IS NOT NULL AND rec_value <> ''
)
SELECT * FROM records WHERE basket_key = (SELECT max(basket_key) FROM records)
