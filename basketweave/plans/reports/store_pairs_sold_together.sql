WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item, ss_line_number AS line_number
  FROM store_sales JOIN item ON i_item_sk = ss_item_sk
  WHERE ss_store_sk IN (1, 2, 3, 5, 8) AND i_category_id IN (1, 2, 3, 4)
), kept AS (
  SELECT * FROM lines
  WINDOW basket AS (PARTITION BY ticket)
  QUALIFY row_number() OVER (basket ORDER BY line_number NULLS LAST, item)
    > count(*) OVER basket - count(*) OVER basket % 11
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY item::VARCHAR) AS place FROM kept
), pairs AS (
  SELECT a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.ticket IS NOT DISTINCT FROM b.ticket AND a.place < b.place
)
SELECT pid1, pid2, count(*) AS cnt FROM pairs GROUP BY ALL HAVING cnt > 49
