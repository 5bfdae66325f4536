WITH views AS (
  SELECT DISTINCT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL AND click_ts IS NOT NULL
), steps AS (
  SELECT lag(item) OVER in_time AS from_pid, item AS to_pid
  FROM views
  WINDOW in_time AS (PARTITION BY viewer ORDER BY click_ts, item)
  QUALIFY click_ts <= lag(click_ts) OVER in_time + INTERVAL 30 MINUTE AND from_pid <> to_pid
)
SELECT from_pid, to_pid, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY from_pid) AS probability
FROM steps GROUP BY from_pid, to_pid
