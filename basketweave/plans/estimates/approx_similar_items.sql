WITH audiences AS (
  SELECT wcs_user_sk AS viewer, wcs_item_sk AS item, count(*) OVER (PARTITION BY item) AS viewers
  FROM web_clickstreams
  WHERE viewer IS NOT NULL AND item IS NOT NULL
  GROUP BY viewer, item QUALIFY viewers >= 10
), pairs AS (
  SELECT viewer, a.item AS pid1, b.item AS pid2, a.viewers + b.viewers AS both_sizes
  FROM audiences a JOIN audiences b USING (viewer)
  WHERE a.item::VARCHAR < b.item::VARCHAR
)
SELECT pid1, pid2, count(*) / (both_sizes - count(*)) AS similarity
FROM pairs GROUP BY pid1, pid2, both_sizes HAVING 10 * count(*) >= 3 * (both_sizes - count(*))
