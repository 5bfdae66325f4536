WITH lines AS (
  SELECT store_sales.* EXCLUDE (ss_loaded_ts), i_category_id, count(*) AS copies
  FROM store_sales JOIN item ON i_item_sk = ss_item_sk
  WHERE ss_ticket_number IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_sold_ts IS NOT NULL
  GROUP BY ALL
), trips AS (
  SELECT *, if(count(DISTINCT ss_customer_sk) OVER trip = 1, max(ss_customer_sk) OVER trip, NULL) AS customer_sk
  FROM lines WINDOW trip AS (PARTITION BY ss_sold_ts::DATE, ss_store_sk, ss_ticket_number)
)
SELECT ss_sold_ts::DATE AS sold_date, ss_store_sk AS store_sk, ss_ticket_number AS ticket, ss_item_sk AS pid,
  i_category_id AS category_id, customer_sk, count(*) AS line_count, sum(copies - 1)::BIGINT AS copies_dropped,
  coalesce(sum(ss_quantity), 0)::BIGINT AS units, coalesce(sum(ss_net_paid), 0)::DECIMAL(19, 2) AS net_paid
FROM trips GROUP BY ALL
