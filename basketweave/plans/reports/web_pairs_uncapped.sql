WITH views AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
), copies AS (
  SELECT viewer, item, count(*) AS n FROM views GROUP BY ALL
)
SELECT least(a.item::VARCHAR, b.item::VARCHAR)::BIGINT AS pid1,
  greatest(a.item::VARCHAR, b.item::VARCHAR)::BIGINT AS pid2,
  sum(CASE WHEN a.item = b.item THEN a.n * (a.n - 1) // 2 ELSE a.n * b.n END)::BIGINT AS cnt
FROM copies a JOIN copies b USING (viewer)
WHERE a.item IN (9, 10, 20) AND (b.item NOT IN (9, 10, 20) OR a.item <= b.item)
GROUP BY ALL HAVING cnt > 0
