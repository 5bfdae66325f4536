WITH views AS (
  SELECT DISTINCT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
    AND wcs_loaded_ts BETWEEN click_ts AND click_ts + INTERVAL 24 HOUR
), paused AS (
  SELECT *, click_ts > lag(click_ts) OVER (PARTITION BY viewer ORDER BY click_ts) + INTERVAL 30 MINUTE AS pause
  FROM views
), visits AS (
  SELECT *, count(*) FILTER (pause) OVER (PARTITION BY viewer ORDER BY click_ts) AS visit FROM paused
)
SELECT viewer AS cid, min(click_ts) AS first_ts, max(click_ts) AS last_ts, count(*) AS view_count,
  count(DISTINCT item) AS item_count
FROM visits GROUP BY viewer, visit
