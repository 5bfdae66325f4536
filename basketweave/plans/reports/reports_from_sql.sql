WITH entries AS (
  SELECT 'store' AS channel, 11 AS cycle, ss_ticket_number AS basket, ss_item_sk AS item, ss_line_number AS arrival
  FROM store_sales JOIN item ON i_item_sk = ss_item_sk
  WHERE ss_store_sk IN (1, 2, 3, 5, 8) AND i_category_id IN (1, 2, 3, 4)
  UNION ALL
  SELECT 'web', 33, wcs_user_sk, wcs_item_sk, epoch_us(wcs_click_ts)
  FROM web_clickstreams WHERE wcs_user_sk IS NOT NULL AND wcs_item_sk IS NOT NULL
), kept AS (
  SELECT *, row_number() OVER (own ORDER BY arrival NULLS LAST, item) AS place FROM entries
  WINDOW own AS (PARTITION BY channel, basket)
  QUALIFY place > count(*) OVER own - count(*) OVER own % cycle
)
SELECT a.channel, a.item AS pid1, b.item AS pid2, count(*) AS cnt, count(DISTINCT [a.basket]) AS baskets
FROM kept a JOIN kept b ON a.channel = b.channel AND a.basket IS NOT DISTINCT FROM b.basket
WHERE (a.item::VARCHAR, a.place) < (b.item::VARCHAR, b.place)
GROUP BY 1, 2, 3 HAVING if(a.channel = 'store', cnt > 49, pid1 IN (9, 10, 20))
