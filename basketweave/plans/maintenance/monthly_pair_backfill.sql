WITH lines AS (
  SELECT date_trunc('month', ss_sold_ts)::DATE AS sold_month, ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales WHERE item IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sold_month, ticket ORDER BY item::VARCHAR) AS place FROM lines
), pairs AS (
  SELECT a.sold_month, a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.sold_month = b.sold_month AND a.ticket = b.ticket AND a.place < b.place
)
SELECT sold_month, pid1, pid2, count(*) AS cnt FROM pairs GROUP BY ALL HAVING cnt > 1
