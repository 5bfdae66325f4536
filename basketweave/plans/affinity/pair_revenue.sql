WITH sold AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item,
    coalesce(sum(ss_net_paid), 0) AS paid, coalesce(sum(ss_quantity), 0) AS quantity
  FROM store_sales GROUP BY ALL
)
SELECT a.item AS pid1, b.item AS pid2, count(*) AS baskets, sum(a.paid)::DECIMAL(19, 2) AS revenue1,
  sum(b.paid)::DECIMAL(19, 2) AS revenue2, sum(a.quantity + b.quantity)::BIGINT AS units
FROM sold a JOIN sold b USING (ticket)
WHERE a.item::VARCHAR < b.item::VARCHAR
GROUP BY ALL HAVING baskets >= 50
