WITH views AS (
  SELECT DISTINCT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL AND click_ts IS NOT NULL
), paused AS (
  SELECT *, click_ts > lag(click_ts) OVER (PARTITION BY viewer ORDER BY click_ts) + INTERVAL 30 MINUTE AS pause
  FROM views
), visits AS (
  SELECT *, count(*) FILTER (pause) OVER (PARTITION BY viewer ORDER BY click_ts) AS visit FROM paused
), seen AS (
  SELECT DISTINCT viewer, visit, item FROM visits
), pairs AS (
  SELECT viewer, visit, a.item AS pid1, b.item AS pid2
  FROM seen a JOIN seen b USING (viewer, visit)
  WHERE a.item::VARCHAR < b.item::VARCHAR
)
SELECT pid1, pid2, count(*) AS sessions, count(DISTINCT viewer) AS users
FROM pairs GROUP BY ALL HAVING sessions >= 20
