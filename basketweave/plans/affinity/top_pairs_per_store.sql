WITH sold AS (
  SELECT DISTINCT ss_store_sk AS store_sk, ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
), pairs AS (
  SELECT store_sk, ticket, a.item AS pid1, b.item AS pid2
  FROM sold a JOIN sold b USING (store_sk, ticket)
  WHERE a.item::VARCHAR < b.item::VARCHAR
)
SELECT store_sk, row_number() OVER (PARTITION BY store_sk ORDER BY count(*) DESC, pid1, pid2)::INT AS rnk,
  pid1, pid2, count(*) AS baskets, sum(count(*)) OVER (PARTITION BY pid1, pid2)::BIGINT AS chain_baskets
FROM pairs GROUP BY store_sk, pid1, pid2 QUALIFY rnk <= 10
