WITH sizes AS (
  SELECT 'store' AS channel, count(*) AS n FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY ss_ticket_number
  UNION ALL
  SELECT 'web', count(*) FROM web_clickstreams
  WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY wcs_user_sk
), judged AS (
  SELECT channel, pairs_per_row, n,
    sum(n * (n - 1) // 2) OVER (budget ORDER BY n) <= pairs_per_row * sum(n) OVER budget AS fits
  FROM (SELECT *, unnest([1, 2, 5, 10, 50]) AS pairs_per_row FROM sizes)
  WINDOW budget AS (PARTITION BY channel, pairs_per_row)
)
SELECT channel, pairs_per_row,
  min(n) FILTER (NOT fits) - 1 AS max_rows, min(n * (n - 1) // 2) FILTER (NOT fits) - 1 AS item_set_max,
  (sum(n * (n - 1) // 2) FILTER (fits))::BIGINT AS pair_count, count(*) FILTER (NOT fits) AS baskets_cut
FROM judged GROUP BY ALL HAVING bool_or(fits)
