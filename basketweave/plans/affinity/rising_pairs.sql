WITH sold AS (
  SELECT DISTINCT date_trunc('month', ss_sold_ts)::DATE AS sold_month, ss_ticket_number AS ticket,
    ss_item_sk AS item
  FROM store_sales
  WHERE sold_month IS NOT NULL AND ticket IS NOT NULL AND item IS NOT NULL
), pairs AS (
  SELECT sold_month, ticket, a.item AS pid1, b.item AS pid2
  FROM sold a JOIN sold b USING (sold_month, ticket)
  WHERE a.item::VARCHAR < b.item::VARCHAR
), counts AS (
  SELECT sold_month, pid1, pid2, count(*) AS baskets FROM pairs GROUP BY ALL
), totals AS (
  SELECT sold_month, count(DISTINCT ticket) AS total FROM sold GROUP BY ALL
)
SELECT c.*, coalesce(p.baskets, 0) AS previous_baskets
FROM counts c
JOIN totals own ON own.sold_month = c.sold_month
JOIN totals earlier ON earlier.sold_month = c.sold_month - INTERVAL 1 MONTH
LEFT JOIN counts p ON p.sold_month = earlier.sold_month AND p.pid1 = c.pid1 AND p.pid2 = c.pid2
WHERE c.baskets >= 5 AND c.baskets * earlier.total >= 2 * previous_baskets * own.total
