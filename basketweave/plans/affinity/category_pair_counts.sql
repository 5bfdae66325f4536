WITH lines AS (
  SELECT ss_ticket_number AS ticket, i_category_id AS item
  FROM store_sales JOIN item ON i_item_sk = ss_item_sk
  WHERE i_category_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY item::VARCHAR) AS place FROM lines
), pairs AS (
  SELECT a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.ticket = b.ticket AND a.place < b.place
)
SELECT pid1 AS category1, pid2 AS category2, count(*) AS cnt, count(DISTINCT ticket) AS baskets
FROM pairs GROUP BY ALL
