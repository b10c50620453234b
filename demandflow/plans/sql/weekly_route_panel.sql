-- Sparse weekly panel of shipped volume (m3) per origin_destination route.
SELECT origin || '_' || destination AS unique_id, ds,
  sum(volume_cm3) / 1e6 AS y, count(*) AS total_items
FROM (__route_line_facts__)
GROUP BY 1, 2
