-- Trimmed median of freight / (km * m3) over historical lines with positive freight.
WITH ln AS (
  SELECT DISTINCT
    CASE WHEN lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) END AS order_id,
    order_item_id,
    CASE WHEN lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) END AS product_id,
    CASE WHEN lower(regexp_replace(seller_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(seller_id, '^\s+|\s+$', '', 'g')) END AS seller_id,
    shipping_limit_date, price, freight_value
  FROM order_lines
),
o AS (
  SELECT DISTINCT
    CASE WHEN lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) END AS order_id,
    CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) END AS customer_id,
    order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date
  FROM purchases
),
buyers AS (
  SELECT DISTINCT
    CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) END AS customer_id,
    CASE WHEN regexp_extract(customer_zip_code_prefix, '^\s*0*([0-9]+?)(\.0)?\s*$', 1) = '' THEN NULL
         ELSE substr(lpad(regexp_extract(customer_zip_code_prefix, '^\s*0*([0-9]+?)(\.0)?\s*$', 1),
              CAST(greatest(5, length(regexp_extract(customer_zip_code_prefix, '^\s*0*([0-9]+?)(\.0)?\s*$', 1))) AS INTEGER), '0'), 1, 2)
    END AS destination
  FROM shoppers
),
sellers AS (
  SELECT DISTINCT
    CASE WHEN lower(regexp_replace(seller_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(seller_id, '^\s+|\s+$', '', 'g')) END AS seller_id,
    CASE WHEN regexp_extract(seller_zip_code_prefix, '^\s*0*([0-9]+?)(\.0)?\s*$', 1) = '' THEN NULL
         ELSE substr(lpad(regexp_extract(seller_zip_code_prefix, '^\s*0*([0-9]+?)(\.0)?\s*$', 1),
              CAST(greatest(5, length(regexp_extract(seller_zip_code_prefix, '^\s*0*([0-9]+?)(\.0)?\s*$', 1))) AS INTEGER), '0'), 1, 2)
    END AS origin
  FROM merchants
),
prods AS (
  SELECT CASE WHEN lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
              ELSE lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) END AS product_id,
    product_length_cm * product_height_cm * product_width_cm / 1e6 AS m3
  FROM (SELECT DISTINCT * FROM products)
),
lines AS (
  SELECT ln.freight_value, b.destination, s.origin, p.m3
  FROM ln JOIN o ON ln.order_id = o.order_id JOIN buyers b ON o.customer_id = b.customer_id
  JOIN sellers s ON ln.seller_id = s.seller_id LEFT JOIN prods p ON ln.product_id = p.product_id
  WHERE ln.freight_value > 0
),
med AS (SELECT coalesce(median(m3) FILTER (WHERE m3 > 0), 0.05) AS med FROM lines),
reg AS (SELECT * FROM (__build_region_nodes__)),
geo AS (
  SELECT l.freight_value, CASE WHEN l.m3 > 0 THEN l.m3 ELSE med.med END AS m3,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(d.lat) - radians(og.lat)) / 2), 2)
      + cos(radians(og.lat)) * cos(radians(d.lat)) * pow(sin((radians(d.lng) - radians(og.lng)) / 2), 2)))) AS km
  FROM lines l JOIN reg og ON l.origin = og.region_id JOIN reg d ON l.destination = d.region_id CROSS JOIN med
),
rr AS (SELECT freight_value / (km * m3) AS r FROM geo WHERE km > 1e-6 AND freight_value / (km * m3) > 0),
q AS (SELECT quantile_cont(r, 0.05) AS lo, quantile_cont(r, 0.95) AS hi FROM rr)
SELECT coalesce(median(r), 6.0) AS rate, count(r) AS n_lines FROM rr, q WHERE r >= lo AND r <= hi
