WITH RECURSIVE sold AS (
  SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item
  FROM store_sales
  WHERE ticket IS NOT NULL AND item IS NOT NULL
), occurrences AS (
  (SELECT ticket, [item] AS items FROM sold QUALIFY count(*) OVER (PARTITION BY item) >= 50)
  UNION ALL
  SELECT o.ticket, list_append(o.items, s.item)
  FROM occurrences o JOIN sold s ON s.ticket = o.ticket AND s.item > o.items[-1]
  QUALIFY count(*) OVER (PARTITION BY o.items, s.item) >= 50
), frequent AS (
  SELECT items, count(*) AS baskets FROM occurrences GROUP BY items
), split AS (
  SELECT *, unnest(items) AS consequent FROM frequent WHERE len(items) > 2
)
SELECT array_to_string(given.items, ',') AS antecedent, consequent, s.baskets,
  s.baskets / given.baskets AS confidence,
  s.baskets / given.baskets / (wanted.baskets / (SELECT count(DISTINCT ticket) FROM sold)) AS lift
FROM split s
JOIN frequent given ON given.items = list_filter(s.items, lambda entry: entry <> consequent)
JOIN frequent wanted ON wanted.items = [consequent]
WHERE 2 * s.baskets >= given.baskets
