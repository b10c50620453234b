-- The sparse panel as (unique_id, ds, y) without invalid rows.
SELECT unique_id, ds, CAST(y AS DOUBLE) AS y FROM (__weekly_route_panel__)
WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND y IS NOT NULL AND y >= 0
