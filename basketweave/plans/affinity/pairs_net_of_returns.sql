WITH sold AS (
  SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item, EXISTS (
    SELECT 1 FROM store_returns WHERE sr_ticket_number = ss_ticket_number AND sr_item_sk = ss_item_sk
  ) AS back
  FROM store_sales
), pairs AS (
  SELECT ticket, a.item AS pid1, b.item AS pid2, a.back AS back1, b.back AS back2
  FROM sold a JOIN sold b USING (ticket)
  WHERE a.item::VARCHAR < b.item::VARCHAR
)
SELECT pid1, pid2, count(*) AS baskets, count(*) FILTER (NOT back1 AND NOT back2) AS kept_both,
  count(*) FILTER (back1 AND NOT back2) AS returned_first,
  count(*) FILTER (NOT back1 AND back2) AS returned_second,
  count(*) FILTER (back1 AND back2) AS returned_both
FROM pairs GROUP BY ALL HAVING baskets >= 50
