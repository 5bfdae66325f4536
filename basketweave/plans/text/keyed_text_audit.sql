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
), described AS (
  SELECT *, count(*) OVER (PARTITION BY file_id, run) AS run_lines,
    count(DISTINCT run) OVER (PARTITION BY file_id, rec_key) AS key_runs
  FROM runs
)
SELECT file_id, count(*) AS line_count, count(*) - count(rec_key) AS skipped,
  count(*) FILTER (contains(rec_value, chr(9))) AS extra_fields,
  count(DISTINCT rec_key) AS key_count, count(DISTINCT run) AS run_count,
  count(DISTINCT rec_key) FILTER (key_runs > 1) AS split_keys, coalesce(max(run_lines), 0) AS longest_run
FROM keyed_lines LEFT JOIN described USING (file_id, line_no)
GROUP BY file_id
