-- Headline metrics of the weekly route panel.
WITH facts AS (SELECT * FROM (__route_line_facts__)),
panel AS (SELECT * FROM (__weekly_route_panel__)),
fallback AS (
  SELECT coalesce(median(v) FILTER (WHERE v > 0), 1000.0) AS median_cm3
  FROM (SELECT DISTINCT * FROM products) p,
       LATERAL (SELECT p.product_length_cm * p.product_width_cm * p.product_height_cm AS v)
)
SELECT 'rows_panel' AS metric, CAST(count(*) AS DOUBLE) AS value FROM panel
UNION ALL SELECT 'active_routes', CAST(count(DISTINCT unique_id) AS DOUBLE) FROM panel
UNION ALL SELECT 'total_volume_m3', coalesce(sum(y), 0.0) FROM panel
UNION ALL SELECT 'rows_missing_product_volume_filled', CAST(count(*) FILTER (WHERE filled) AS DOUBLE) FROM facts
UNION ALL SELECT 'median_product_volume_cm3_fallback', median_cm3 FROM fallback
