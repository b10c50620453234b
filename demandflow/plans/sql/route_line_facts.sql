-- Distinct lines of kept orders with route regions, purchase week and volume in cm3.
WITH
clean_orders AS (
  SELECT DISTINCT
    CASE WHEN lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) END AS order_id,
    CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) END AS customer_id,
    order_status, order_purchase_timestamp AS ts
  FROM purchases
  WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
    AND order_purchase_timestamp IS NOT NULL
    AND order_purchase_timestamp < TIMESTAMP '2018-08-27 00:00:00'
),
kept_orders AS (
  SELECT order_id, customer_id, CAST(date_trunc('week', ts) AS DATE) AS ds FROM clean_orders
),
buyer_zip AS (
  SELECT
    CASE WHEN lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) END AS customer_id,
    regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g') AS z
  FROM shoppers
),
buyers AS (
  SELECT DISTINCT customer_id,
    substr(CASE WHEN length(n) < 5 THEN lpad(n, 5, '0') ELSE n END, 1, 2) AS destination
  FROM (
    SELECT customer_id,
      CASE WHEN regexp_replace(regexp_extract(z, '^([0-9]+)', 1), '^0+', '') = '' THEN '0'
           ELSE regexp_replace(regexp_extract(z, '^([0-9]+)', 1), '^0+', '') END AS n
    FROM buyer_zip WHERE regexp_matches(z, '^[0-9]+(\.0)?$')
  )
),
seller_zip AS (
  SELECT
    CASE WHEN lower(regexp_replace(seller_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(seller_id, '^\s+|\s+$', '', 'g')) END AS seller_id,
    regexp_replace(seller_zip_code_prefix, '^\s+|\s+$', '', 'g') AS z
  FROM merchants
),
sellers AS (
  SELECT DISTINCT seller_id,
    substr(CASE WHEN length(n) < 5 THEN lpad(n, 5, '0') ELSE n END, 1, 2) AS origin
  FROM (
    SELECT seller_id,
      CASE WHEN regexp_replace(regexp_extract(z, '^([0-9]+)', 1), '^0+', '') = '' THEN '0'
           ELSE regexp_replace(regexp_extract(z, '^([0-9]+)', 1), '^0+', '') END AS n
    FROM seller_zip WHERE regexp_matches(z, '^[0-9]+(\.0)?$')
  )
),
catalogue AS (
  SELECT DISTINCT
    CASE WHEN lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none') THEN NULL
         ELSE lower(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) END AS product_id,
    product_length_cm * product_width_cm * product_height_cm AS v
  FROM (SELECT DISTINCT * FROM products)
),
fallback AS (
  SELECT coalesce(median(v) FILTER (WHERE v > 0), 1000.0) AS median_cm3 FROM catalogue
),
lines AS (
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
facts AS (
  SELECT s.origin, b.destination, o.ds,
    CASE WHEN c.v > 0 THEN c.v ELSE f.median_cm3 END AS volume_cm3,
    NOT coalesce(c.v > 0, false) AS filled, f.median_cm3, l.product_id
  FROM lines l
  JOIN kept_orders o ON l.order_id = o.order_id
  JOIN buyers b ON o.customer_id = b.customer_id
  JOIN sellers s ON l.seller_id = s.seller_id
  LEFT JOIN catalogue c ON l.product_id = c.product_id
  CROSS JOIN fallback f
)
SELECT * FROM facts
