WITH stripped AS (
  SELECT file_id, line_no, regexp_replace(raw_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM keyed_lines
), records AS (
  SELECT file_id, line_no, split_part(line, chr(9), 1) AS rec_key,
    substr(line, strpos(line, chr(9)) + 1) AS rec_value
  FROM stripped
  WHERE contains(line, chr(9))
)
SELECT *, split_part(rec_value, chr(9), 1) AS first_field,
  (len(string_split(rec_value, chr(9))) + 1)::INT AS field_count
FROM records
