WITH sold AS (
  SELECT DISTINCT ss_sold_ts < TIMESTAMP '2024-10-01' AS history, ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales
), pairs AS (
  SELECT history, a.item, b.item AS partner
  FROM sold a JOIN sold b USING (history, ticket) WHERE a.item <> b.item
), partners AS (
  SELECT item, partner, row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, partner) AS rnk
  FROM pairs WHERE history GROUP BY item, partner
), tried AS (
  SELECT rnk FROM pairs LEFT JOIN partners USING (item, partner) WHERE NOT history
), counted AS (
  SELECT k, (SELECT count(*) FROM tried) AS trials, (SELECT count(*) FROM tried WHERE rnk <= k) AS hits
  FROM (VALUES (1), (5), (10), (30)) lengths(k)
)
SELECT *, hits / nullif(trials, 0) AS hit_rate FROM counted
