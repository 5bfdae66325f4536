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
  SELECT t.*, own.n AS a, other.n AS b
  FROM together t JOIN support own ON own.item = t.item JOIN support other ON other.item = t.partner
), scored AS (
  SELECT *, baskets / (a + b - baskets) AS similarity FROM measured WHERE baskets >= 2
)
SELECT item AS pid,
  row_number() OVER (PARTITION BY item ORDER BY similarity DESC, baskets DESC, partner)::INT AS rnk,
  partner, baskets, similarity
FROM scored QUALIFY rnk <= 10
