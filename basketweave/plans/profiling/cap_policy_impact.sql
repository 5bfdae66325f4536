WITH sizes AS (
  SELECT 'store' AS channel, ss_ticket_number AS basket, count(*) AS n
  FROM store_sales WHERE ss_item_sk IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'web', wcs_user_sk, count(*)
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL GROUP BY ALL
), capped AS (
  SELECT *, unnest([6, 45, 500, 4950]) AS item_set_max, unnest([4, 10, 32, 100]) AS max_rows FROM sizes
), ruled AS (
  SELECT *, unnest(['wrap', 'omit', 'omit_plus_one', 'none']) AS cap_rule,
    unnest([n % (max_rows + 1), if(n <= max_rows, n, 0), if(n <= max_rows + 1, n, 0), n]) AS k
  FROM capped
)
SELECT channel, item_set_max, cap_rule, max_rows, count(*) FILTER (k < n) AS baskets_cut,
  sum(k)::BIGINT AS rows_kept, sum(k * (k - 1) // 2)::BIGINT AS pair_count
FROM ruled GROUP BY ALL
