WITH sold AS (
  SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales
  WHERE ticket IS NOT NULL AND item IS NOT NULL
), support AS (
  SELECT item, count(*) AS n FROM sold GROUP BY item
), together AS (
  SELECT a.item, b.item AS partner, count(*) AS baskets
  FROM sold a JOIN sold b USING (ticket)
  WHERE a.item <> b.item
  GROUP BY ALL
), measured AS (
  SELECT t.*, own.n AS a, other.n AS b, (SELECT count(DISTINCT ticket) FROM sold) AS total
  FROM together t JOIN support own ON own.item = t.item JOIN support other ON other.item = t.partner
)
SELECT item AS antecedent, partner AS consequent, baskets, baskets / total AS support,
  baskets / a AS confidence, confidence / (b / total) AS lift
FROM measured WHERE baskets >= 5 AND 5 * baskets >= a
