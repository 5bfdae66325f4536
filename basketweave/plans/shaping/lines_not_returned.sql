SELECT ss_ticket_number AS ticket, ss_item_sk AS pid, ss_line_number AS line_number, ss_net_paid AS net_paid
FROM store_sales
WHERE NOT EXISTS (
  SELECT 1 FROM store_returns WHERE sr_ticket_number = ss_ticket_number AND sr_item_sk = ss_item_sk
)
