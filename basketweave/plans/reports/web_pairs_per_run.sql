WITH runs AS (
  SELECT *, floor((sqrt(8.0 * item_set_max + 1) + 1) / 2)::BIGINT AS max_rows
  FROM run_settings WHERE job = 'web' AND item_set_max >= 0 AND row_limit >= 0
), views AS (
  SELECT unnest((SELECT list(DISTINCT max_rows) FROM runs)) AS max_rows,
    wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
), kept AS (
  SELECT * FROM views
  WINDOW basket AS (PARTITION BY max_rows, viewer)
  QUALIFY row_number() OVER (basket ORDER BY click_ts NULLS LAST, item)
    > count(*) OVER basket - count(*) OVER basket % (max_rows + 1)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY max_rows, viewer ORDER BY item::VARCHAR) AS place FROM kept
), pairs AS (
  SELECT a.max_rows, a.viewer, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.max_rows = b.max_rows AND a.viewer = b.viewer AND a.place < b.place
)
SELECT run_id, pid1, pid2, count(*) AS cnt
FROM pairs JOIN runs USING (max_rows)
WHERE list_contains(item_sks, pid1)
GROUP BY run_id, pid1, pid2, row_limit
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY pid1, cnt, pid2) <= row_limit
