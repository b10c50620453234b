-- Catalogue product volumes in m3 with the median fallback.
WITH p AS (
  SELECT CASE WHEN lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
              ELSE lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) END AS product_id,
    product_length_cm * product_width_cm * product_height_cm AS v
  FROM (SELECT DISTINCT * FROM products)
),
m AS (SELECT coalesce(median(v) FILTER (WHERE v > 0), 1000.0) AS med FROM p)
SELECT product_id, CASE WHEN v > 0 THEN v ELSE med END / 1e6 AS volume_m3, NOT coalesce(v > 0, false) AS filled
FROM p, m
