WITH RECURSIVE sold AS (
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
  SELECT t.*, own.n AS a, other.n AS b
  FROM together t JOIN support own ON own.item = t.item JOIN support other ON other.item = t.partner
), strong AS (
  SELECT item, partner FROM measured WHERE baskets >= 5 AND 10 * baskets >= a + b - baskets
), reached AS (
  SELECT item, item AS other FROM strong
  UNION
  SELECT r.item, s.partner FROM reached r JOIN strong s ON s.item = r.other
)
SELECT item AS pid, min(other) AS family, count(*) AS family_size,
  (SELECT count(*) FROM strong s WHERE s.item = r.item) AS links
FROM reached r GROUP BY item
