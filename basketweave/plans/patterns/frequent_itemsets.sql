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
)
SELECT array_to_string(items, ',') AS item_list, len(items)::INT AS item_count, baskets, NOT EXISTS (
  SELECT 1 FROM frequent larger WHERE len(larger.items) > len(f.items) AND list_has_all(larger.items, f.items)
) AS is_maximal
FROM frequent f
