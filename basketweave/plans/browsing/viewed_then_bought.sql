SELECT wcs_item_sk AS viewed_pid, ss_item_sk AS bought_pid, count(DISTINCT ss_customer_sk) AS customers
FROM web_clickstreams JOIN store_sales ON ss_customer_sk = wcs_user_sk
WHERE ss_sold_ts > wcs_click_ts AND ss_sold_ts <= wcs_click_ts + INTERVAL 168 HOUR
  AND viewed_pid IS NOT NULL AND bought_pid IS NOT NULL
GROUP BY ALL HAVING customers >= 3
