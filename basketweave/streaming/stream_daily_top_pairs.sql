WITH views AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
    AND wcs_loaded_ts BETWEEN click_ts AND click_ts + INTERVAL 24 HOUR
), seen AS (
  SELECT DISTINCT click_ts::DATE AS view_date, viewer, item FROM views
), kept AS (
  SELECT * FROM seen QUALIFY count(*) OVER (PARTITION BY view_date, viewer) <= 32
), pairs AS (
  SELECT view_date, viewer, a.item AS pid1, b.item AS pid2
  FROM kept a JOIN kept b USING (view_date, viewer)
  WHERE a.item::VARCHAR < b.item::VARCHAR
)
SELECT view_date, row_number() OVER (PARTITION BY view_date ORDER BY count(*) DESC, pid1, pid2)::INT AS rnk,
  pid1, pid2, count(*) AS users
FROM pairs GROUP BY view_date, pid1, pid2 QUALIFY rnk <= 10
