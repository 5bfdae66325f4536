WITH bought AS (
  SELECT DISTINCT ss_ticket_number AS ticket, ss_customer_sk AS customer, ss_item_sk AS item
  FROM store_sales JOIN item ON i_item_sk = ss_item_sk
  WHERE ss_store_sk IN (1, 2, 3, 5, 8) AND i_category_id IN (1, 2, 3, 4)
), pairs AS (
  SELECT ticket, customer, a.item AS pid1, b.item AS pid2
  FROM bought a JOIN bought b USING (ticket, customer)
  WHERE a.item::VARCHAR < b.item::VARCHAR
)
SELECT pid1, pid2, count(DISTINCT customer) AS customers, count(*) AS purchases
FROM pairs GROUP BY ALL HAVING customers >= 50
