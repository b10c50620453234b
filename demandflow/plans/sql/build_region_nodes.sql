-- Two-digit postal regions: centroid of one point per prefix and the most frequent state.
WITH pts AS (
  SELECT regexp_extract(geolocation_zip_code_prefix, '^\s*0*([0-9]+?)(\.0)?\s*$', 1) AS n,
    geolocation_lat AS lat, geolocation_lng AS lng,
    upper(regexp_replace(geolocation_state, '^\s+|\s+$', '', 'g')) AS state
  FROM geo_points WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
),
valid AS (
  SELECT CASE WHEN length(n) < 5 THEN lpad(n, 5, '0') ELSE n END AS zip, lat, lng, state FROM pts WHERE n <> ''
),
firsts AS (
  SELECT DISTINCT ON (zip) zip, substr(zip, 1, 2) AS region_id, lat, lng, state
  FROM valid ORDER BY zip, lat, lng, state NULLS FIRST
),
cen AS (SELECT region_id, avg(lat) AS lat, avg(lng) AS lng FROM firsts GROUP BY 1),
votes AS (SELECT region_id, state, count(*) AS n FROM firsts WHERE state IS NOT NULL AND state <> 'NONE' GROUP BY ALL),
top AS (SELECT DISTINCT ON (region_id) region_id, state FROM votes ORDER BY region_id, n DESC, state)
SELECT region_id, lat, lng, top.state FROM cen LEFT JOIN top USING (region_id)
