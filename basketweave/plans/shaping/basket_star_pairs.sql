WITH lines AS (
  SELECT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales WHERE item IS NOT NULL
)
SELECT ticket, first_value(item) OVER basket AS pid1, item AS pid2
FROM lines
WINDOW basket AS (PARTITION BY ticket ORDER BY item::VARCHAR)
QUALIFY row_number() OVER basket > 1
