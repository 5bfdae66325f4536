WITH RECURSIVE views AS (
  SELECT DISTINCT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL AND click_ts IS NOT NULL
), paused AS (
  SELECT *, click_ts > lag(click_ts) OVER (PARTITION BY viewer ORDER BY click_ts) + INTERVAL 30 MINUTE AS pause
  FROM views
), visits AS (
  SELECT *, count(*) FILTER (pause) OVER (PARTITION BY viewer ORDER BY click_ts) AS visit FROM paused
), paths AS (
  SELECT viewer, visit, item,
    row_number() OVER (PARTITION BY viewer, visit ORDER BY min(click_ts), item) AS place
  FROM visits GROUP BY viewer, visit, item
), occurrences AS (
  SELECT viewer, visit, [item] AS items, place FROM paths
  UNION ALL
  SELECT p.viewer, p.visit, list_append(o.items, p.item), p.place
  FROM occurrences o JOIN paths p ON p.viewer = o.viewer AND p.visit = o.visit AND p.place > o.place
  QUALIFY count(*) OVER (PARTITION BY o.items, p.item) >= 20
)
SELECT array_to_string(items, ',') AS item_list, len(items)::INT AS item_count, count(*) AS sessions
FROM occurrences WHERE len(items) > 1 GROUP BY ALL
