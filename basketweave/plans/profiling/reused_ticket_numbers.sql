WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item, ss_line_number AS line_number,
    ss_store_sk AS store, ss_sold_ts::DATE AS day
  FROM store_sales JOIN item ON i_item_sk = ss_item_sk
  WHERE ss_store_sk IN (1, 2, 3, 5, 8) AND i_category_id IN (1, 2, 3, 4)
), kept AS (
  SELECT *, row_number() OVER (basket ORDER BY line_number NULLS LAST, item, store, day NULLS FIRST) AS place
  FROM lines
  WINDOW basket AS (PARTITION BY ticket)
  QUALIFY place > count(*) OVER basket - count(*) OVER basket % 11
)
SELECT a.ticket, count(DISTINCT (a.store, a.day)) FILTER (a.day IS NOT NULL) AS sales,
  count(DISTINCT a.place) AS basket_rows,
  count(*) FILTER (a.day IS NOT NULL AND b.day IS NOT NULL AND (a.store, a.day) < (b.store, b.day)) AS false_pairs
FROM kept a JOIN kept b ON a.ticket IS NOT DISTINCT FROM b.ticket
GROUP BY a.ticket HAVING sales > 1
