WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales
  WHERE ticket IS NOT NULL AND item IS NOT NULL
)
SELECT ticket, count(*) AS basket_rows, count(DISTINCT item) AS item_count,
  string_agg(item::VARCHAR, ',' ORDER BY item::VARCHAR) AS item_list
FROM lines GROUP BY ticket
