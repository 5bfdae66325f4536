WITH sizes AS (
  SELECT 'store' AS channel, ss_ticket_number AS basket, count(*) AS n
  FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'web', wcs_user_sk, count(*)
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY ALL
)
SELECT channel, n AS basket_rows, count(*) AS baskets, sum(n * (n - 1) // 2)::BIGINT AS pair_count,
  sum(pair_count) OVER (PARTITION BY channel ORDER BY n)::BIGINT AS pairs_up_to, min(basket) AS first_key
FROM sizes GROUP BY channel, n
