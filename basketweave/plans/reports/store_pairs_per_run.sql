WITH runs AS (
  SELECT *, floor((sqrt(8.0 * item_set_max + 1) + 1) / 2)::BIGINT AS max_rows
  FROM run_settings WHERE job = 'store' AND item_set_max >= 0 AND count_greater >= 0
), lines AS (
  SELECT run_id, max_rows, ss_ticket_number AS ticket, ss_item_sk AS item, ss_line_number AS line_number
  FROM store_sales JOIN item ON i_item_sk = ss_item_sk
  JOIN runs ON list_contains(store_sks, ss_store_sk) AND list_contains(category_ids, i_category_id)
), kept AS (
  SELECT * FROM lines
  WINDOW basket AS (PARTITION BY run_id, ticket)
  QUALIFY row_number() OVER (basket ORDER BY line_number NULLS LAST, item)
    > count(*) OVER basket - count(*) OVER basket % (max_rows + 1)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, ticket ORDER BY item::VARCHAR) AS place FROM kept
), pairs AS (
  SELECT a.run_id, a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.run_id = b.run_id AND a.ticket IS NOT DISTINCT FROM b.ticket
    AND a.place < b.place
)
SELECT run_id, pid1, pid2, count(*) AS cnt FROM pairs JOIN runs USING (run_id)
GROUP BY run_id, pid1, pid2, count_greater HAVING cnt > count_greater
