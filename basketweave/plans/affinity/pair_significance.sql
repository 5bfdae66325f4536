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
), cells AS (
  SELECT item AS pid1, partner AS pid2, baskets, a * b / total AS expected,
    unnest([baskets, a - baskets, b - baskets, total - a - b + baskets]) AS observed,
    unnest([a * b, a * (total - b), (total - a) * b, (total - a) * (total - b)]) / total AS by_chance
  FROM measured
  WHERE item::VARCHAR < partner::VARCHAR AND baskets >= 5 AND baskets * total > a * b
)
SELECT pid1, pid2, baskets, expected, 2 * sum(observed * ln(observed / by_chance)) AS g_score
FROM cells WHERE observed > 0 GROUP BY ALL HAVING g_score >= 10.83
