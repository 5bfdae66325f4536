WITH views AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
), kept AS (
  SELECT * FROM views QUALIFY count(*) OVER (PARTITION BY viewer) <= 100
), together AS (
  SELECT a.item AS pid, b.item AS partner, count(*) AS cnt
  FROM kept a JOIN kept b USING (viewer)
  WHERE a.item <> b.item
  GROUP BY ALL
)
SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY cnt DESC, partner)::INT AS rnk, partner, cnt
FROM together WHERE pid IN (9, 10, 20) QUALIFY rnk <= 30
