WITH entries AS (
  SELECT 'store' AS channel, ss_ticket_number AS basket, ss_item_sk AS item FROM store_sales
  UNION
  SELECT 'web', wcs_user_sk, wcs_item_sk FROM web_clickstreams
), pairs AS (
  SELECT channel, basket, a.item AS pid1, b.item AS pid2
  FROM entries a JOIN entries b USING (channel, basket)
  WHERE a.item::VARCHAR < b.item::VARCHAR
), counts AS (
  SELECT pid1, pid2, count(*) FILTER (channel = 'store') AS tickets, count(*) FILTER (channel = 'web') AS users
  FROM pairs GROUP BY ALL
)
SELECT *, CASE WHEN tickets < 50 THEN 'web' WHEN users < 50 THEN 'store' ELSE 'both' END AS frequent_in
FROM counts WHERE tickets >= 50 OR users >= 50
