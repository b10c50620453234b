-- Unit cost from each candidate hub (forecast origin) to each forecast destination.
WITH f AS (SELECT DISTINCT split_part(unique_id, '_', 1) AS facility FROM (__forecast_future_route_demand__)),
d AS (SELECT DISTINCT split_part(unique_id, '_', 2) AS destination FROM (__forecast_future_route_demand__)),
reg AS (SELECT * FROM (__build_region_nodes__)),
rate AS (SELECT rate FROM (__freight_rate_per_km_m3__)),
j AS (
  SELECT f.facility, d.destination, a.lat AS lat1, a.lng AS lng1, b.lat AS lat2, b.lng AS lng2, rate.rate
  FROM f CROSS JOIN d CROSS JOIN rate LEFT JOIN reg a ON f.facility = a.region_id LEFT JOIN reg b ON d.destination = b.region_id
)
SELECT facility, destination,
  CASE WHEN lat1 IS NULL OR lat2 IS NULL THEN rate * 1e9
       ELSE rate * 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
         + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lng2) - radians(lng1)) / 2), 2)))) END AS unit_cost
FROM j
