WITH views AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
), kept AS (
  SELECT * FROM views QUALIFY count(*) OVER (PARTITION BY viewer) <= 100
)
SELECT row_number() OVER (ORDER BY count(*) DESC, b.item)::INT AS rnk, b.item AS pid, count(*) AS cnt
FROM kept a JOIN kept b USING (viewer)
WHERE a.item = 10 AND b.item <> 10
GROUP BY b.item QUALIFY rnk <= 30
