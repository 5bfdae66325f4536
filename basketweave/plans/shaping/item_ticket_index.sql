WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales
  WHERE ticket IS NOT NULL AND item IS NOT NULL
)
SELECT item AS pid, ticket, count(*) AS copies, row_number() OVER (PARTITION BY item ORDER BY ticket) AS seq,
  count(*) OVER (PARTITION BY item) AS ticket_count
FROM lines GROUP BY item, ticket
