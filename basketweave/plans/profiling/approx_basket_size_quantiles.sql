WITH sizes AS (
  SELECT 'store' AS channel, ss_ticket_number AS basket, count(*) AS n
  FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'web', wcs_user_sk, count(*)
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT channel, n, row_number() OVER (PARTITION BY channel ORDER BY n) AS place,
    count(*) OVER (PARTITION BY channel) AS baskets
  FROM sizes
), asked AS (
  SELECT *, unnest([500, 900, 990, 999]) AS per_mille FROM placed
)
SELECT channel, per_mille, n AS basket_rows, n * (n - 1) // 2 AS item_set_max, baskets
FROM asked WHERE place = (baskets * per_mille + 999) // 1000
