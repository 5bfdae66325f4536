WITH sales AS (
  SELECT *, count(*) AS copies FROM store_sales GROUP BY ALL
), clicks AS (
  SELECT *, count(*) AS copies FROM web_clickstreams GROUP BY ALL
), outcomes AS (
  SELECT 'store' AS channel, copies, CASE
    WHEN ss_item_sk IS NULL THEN 'null_item'
    WHEN i_item_sk IS NULL THEN 'unknown_item'
    WHEN i_category_id IS NULL THEN 'null_category'
    WHEN i_category_id NOT IN (1, 2, 3, 4) THEN 'other_category'
    WHEN ss_store_sk IS NULL THEN 'null_store'
    WHEN ss_store_sk NOT IN (1, 2, 3, 5, 8) THEN 'other_store'
    WHEN ss_ticket_number IS NULL THEN 'kept_null_ticket'
    ELSE 'kept' END AS outcome
  FROM sales LEFT JOIN item ON i_item_sk = ss_item_sk
  UNION ALL
  SELECT 'web', copies, CASE
    WHEN wcs_user_sk IS NULL THEN 'null_user'
    WHEN wcs_item_sk IS NULL THEN 'null_item'
    WHEN i_item_sk IS NULL THEN 'kept_unknown_item'
    ELSE 'kept' END
  FROM clicks LEFT JOIN item ON i_item_sk = wcs_item_sk
)
SELECT channel, outcome, sum(copies)::BIGINT AS row_count, row_count - count(*) AS repeated
FROM outcomes GROUP BY channel, outcome
