-- The table is counted afresh as of every load, and each count is compared with the one before.
WITH loads AS (
  SELECT load_month, lead(load_month) OVER (ORDER BY load_month) AS next_month
  FROM (SELECT DISTINCT date_trunc('month', ss_loaded_ts)::DATE AS load_month FROM store_sales)
), lines AS (
  SELECT load_month, ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales JOIN loads ON date_trunc('month', ss_loaded_ts) <= load_month
  WHERE ticket IS NOT NULL AND item IS NOT NULL
), kept AS (
  SELECT * FROM lines QUALIFY count(*) OVER (PARTITION BY load_month, ticket) <= 10
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY load_month, ticket ORDER BY item::VARCHAR) AS place FROM kept
), pairs AS (
  SELECT a.load_month, a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.load_month = b.load_month AND a.ticket = b.ticket AND a.place < b.place
), counts AS (
  SELECT load_month, next_month, pid1, pid2, count(*) AS cnt
  FROM pairs JOIN loads USING (load_month) GROUP BY ALL
)
SELECT c.pid1, c.pid2, max(c.cnt) FILTER (c.next_month IS NULL) AS cnt,
  max(c.load_month) FILTER (c.cnt IS DISTINCT FROM p.cnt) AS last_changed
FROM counts c LEFT JOIN counts p ON p.next_month = c.load_month AND p.pid1 = c.pid1 AND p.pid2 = c.pid2
GROUP BY c.pid1, c.pid2 HAVING bool_or(c.next_month IS NULL)
