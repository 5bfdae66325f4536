WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item, count(*) OVER (PARTITION BY ticket) AS n,
    row_number() OVER (PARTITION BY ticket ORDER BY ss_line_number NULLS LAST, item) > n - n % 11 AS stays
  FROM store_sales
  WHERE ticket IS NOT NULL AND item IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket ORDER BY item::VARCHAR) AS place FROM lines
), pairs AS (
  SELECT a.ticket, a.item AS pid1, b.item AS pid2, a.n, a.stays AND b.stays AS stays
  FROM ranked a JOIN ranked b ON a.ticket = b.ticket AND a.place < b.place
)
SELECT pid1, pid2, count(*) FILTER (stays) AS cnt_wrap, count(*) FILTER (n <= 10) AS cnt_omit,
  count(*) FILTER (n <= 11) AS cnt_omit_plus_one, count(*) AS cnt_none
FROM pairs GROUP BY ALL
HAVING cnt_none > 49 AND NOT (cnt_wrap = cnt_none AND cnt_omit = cnt_none AND cnt_omit_plus_one = cnt_none)
