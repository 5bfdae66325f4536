WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales
  WHERE ticket IS NOT NULL AND item IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY item::VARCHAR) AS place FROM lines
), pairs AS (
  SELECT a.ticket, a.item AS pid1, b.item AS pid2
  FROM ranked a JOIN ranked b ON a.ticket = b.ticket AND a.place < b.place
), best AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, pid1, pid2)::INT AS rnk, pid1, pid2, count(*) AS cnt
  FROM pairs GROUP BY pid1, pid2 QUALIFY rnk <= 100
)
SELECT best.*, one.i_product_name AS name1, two.i_product_name AS name2
FROM best LEFT JOIN item one ON one.i_item_sk = pid1 LEFT JOIN item two ON two.i_item_sk = pid2
