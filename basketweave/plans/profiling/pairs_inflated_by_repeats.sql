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
), per_ticket AS (
  SELECT a.item AS pid1, b.item AS pid2, count(*) AS made
  FROM kept a JOIN kept b ON a.ticket IS NOT DISTINCT FROM b.ticket
  WHERE (a.item::VARCHAR, a.place) < (b.item::VARCHAR, b.place)
  GROUP BY a.ticket, pid1, pid2
)
SELECT pid1, pid2, sum(made)::BIGINT AS cnt, count(*) AS baskets, max(made) AS most_from_one
FROM per_ticket GROUP BY pid1, pid2 HAVING cnt > 49 AND baskets <= 49
