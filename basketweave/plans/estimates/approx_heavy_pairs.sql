WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales
  WHERE ticket IS NOT NULL AND item IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY item::VARCHAR) AS place FROM lines
), pairs AS (
  SELECT a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.ticket = b.ticket AND a.place < b.place
)
SELECT pid1, pid2, count(*) AS cnt, sum(count(*)) OVER ()::BIGINT AS total_pairs
FROM pairs GROUP BY pid1, pid2 QUALIFY 10000 * cnt >= total_pairs
