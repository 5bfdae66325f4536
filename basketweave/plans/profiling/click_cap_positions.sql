WITH views AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, wcs_click_ts AS click_ts
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
)
SELECT viewer AS cid, row_number() OVER (PARTITION BY viewer ORDER BY click_ts NULLS LAST, item) AS arrival,
  item AS pid, count(*) OVER (PARTITION BY viewer) AS basket_rows,
  arrival > basket_rows - basket_rows % 33 AS kept
FROM views
