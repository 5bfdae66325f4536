WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales WHERE item IS NOT NULL
), kept AS (
  SELECT * FROM lines QUALIFY count(*) OVER (PARTITION BY ticket) <= 32
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY item::VARCHAR) AS place FROM kept
), pairs AS (
  SELECT a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.ticket IS NOT DISTINCT FROM b.ticket AND a.place < b.place
)
SELECT pid1, pid2, count(*) AS cnt FROM pairs GROUP BY ALL
