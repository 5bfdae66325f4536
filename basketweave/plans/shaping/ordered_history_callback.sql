WITH RECURSIVE views AS (
  SELECT wcs_user_sk AS cid, wcs_item_sk AS item,
    row_number() OVER (PARTITION BY cid ORDER BY wcs_click_ts NULLS LAST, item) AS place
  FROM web_clickstreams WHERE cid IS NOT NULL AND item IS NOT NULL
), reaches AS (
  SELECT *, min(again) OVER (PARTITION BY cid ORDER BY place DESC) AS first_repeat
  FROM (SELECT *, lead(place) OVER (PARTITION BY cid, item ORDER BY place) AS again FROM views)
), starts AS (
  SELECT cid, place, 1::BIGINT AS round_no FROM views WHERE place = 1
  UNION ALL
  SELECT cid, first_repeat, round_no + 1 FROM starts JOIN reaches USING (cid, place) WHERE first_repeat IS NOT NULL
)
SELECT views.cid, round_no, count(*) AS item_count, string_agg(item, ',' ORDER BY views.place) AS item_list
FROM views ASOF JOIN starts ON views.cid = starts.cid AND views.place >= starts.place
GROUP BY ALL
