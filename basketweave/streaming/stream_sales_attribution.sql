WITH purchases AS (
  SELECT DISTINCT ss_customer_sk AS customer_sk, ss_item_sk AS pid, ss_sold_ts AS sold_ts FROM store_sales
  WHERE customer_sk IS NOT NULL AND pid IS NOT NULL AND ss_loaded_ts BETWEEN sold_ts AND sold_ts + INTERVAL 168 HOUR
), views AS (
  SELECT DISTINCT wcs_user_sk, wcs_item_sk, wcs_click_ts AS click_ts FROM web_clickstreams
  WHERE wcs_loaded_ts BETWEEN click_ts AND click_ts + INTERVAL 24 HOUR
)
SELECT customer_sk, pid, sold_ts, count(click_ts) AS view_count, max(click_ts) AS last_view_ts
FROM purchases LEFT JOIN views
  ON wcs_user_sk = customer_sk AND wcs_item_sk = pid AND click_ts < sold_ts AND sold_ts <= click_ts + INTERVAL 168 HOUR
GROUP BY ALL
