WITH views AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
    AND wcs_loaded_ts BETWEEN click_ts AND click_ts + INTERVAL 24 HOUR
), windowed AS (
  SELECT viewer,
    time_bucket(INTERVAL 15 MINUTE, click_ts) - unnest([0, 1, 2, 3]) * INTERVAL 15 MINUTE AS window_start
  FROM views
)
SELECT viewer AS cid, window_start, count(*) AS view_count, count(*) * (count(*) - 1) // 2 AS pair_count
FROM windowed GROUP BY ALL HAVING view_count > 32
