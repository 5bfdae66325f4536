WITH timely AS (
  SELECT DISTINCT * EXCLUDE (ss_loaded_ts) FROM store_sales
  WHERE ss_loaded_ts BETWEEN ss_sold_ts AND ss_sold_ts + INTERVAL 168 HOUR
), lines AS (
  SELECT ss_ticket_number AS ticket, ss_sold_ts::DATE AS sold_on, ss_item_sk AS item
  FROM timely WHERE item IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket, sold_on ORDER BY item::VARCHAR) AS place FROM lines
), pairs AS (
  SELECT a.ticket, a.sold_on, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.ticket = b.ticket AND a.sold_on = b.sold_on AND a.place < b.place
)
SELECT pid1, pid2, count(*) AS cnt FROM pairs GROUP BY ALL HAVING cnt > 49
