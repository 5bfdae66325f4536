WITH views AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
), kept AS (
  SELECT * FROM views
  WINDOW basket AS (PARTITION BY viewer)
  QUALIFY row_number() OVER (basket ORDER BY click_ts NULLS LAST, item)
    > count(*) OVER basket - count(*) OVER basket % 33
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY viewer ORDER BY item::VARCHAR) AS place FROM kept
), pairs AS (
  SELECT a.viewer, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.viewer = b.viewer AND a.place < b.place
)
SELECT pid1, pid2, count(*) AS cnt FROM pairs WHERE pid1 IN (9, 10, 20)
GROUP BY ALL ORDER BY pid1, cnt, pid2 LIMIT 30
