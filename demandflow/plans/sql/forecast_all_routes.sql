-- 24 future weeks of every active route: its own forecast, or its share of the pooled forecast of its destination.
WITH panel AS (SELECT * FROM (__weekly_route_panel__)),
own AS (SELECT * FROM (__forecast_future_route_demand__)),
recent AS (
  SELECT unique_id, split_part(unique_id, '_', 2) AS destination, y, date_diff('day', ds, g) // 7 AS back, g
  FROM panel CROSS JOIN (SELECT max(ds) AS g FROM panel)
  WHERE unique_id NOT IN (SELECT unique_id FROM own) AND date_diff('day', ds, g) < 84
),
pools AS (
  SELECT destination, sum(y) AS total, [coalesce(sum(y) FILTER (WHERE back = 3), 0), coalesce(sum(y) FILTER (WHERE back = 2), 0),
    coalesce(sum(y) FILTER (WHERE back = 1), 0), coalesce(sum(y) FILTER (WHERE back = 0), 0)] AS c
  FROM recent GROUP BY destination
),
members AS (SELECT unique_id, destination, g, sum(y) AS y FROM recent GROUP BY ALL)
SELECT unique_id, ds, week_idx, month_idx, 'own' AS source, yhat FROM own
UNION ALL
SELECT unique_id, CAST(g + CAST(7 * k AS INTEGER) AS DATE), CAST(k AS INTEGER), CAST((k - 1) // 4 + 1 AS INTEGER), 'pooled',
  c[((k - 1) % 4) + 1] * y / total
FROM members JOIN pools USING (destination) CROSS JOIN (SELECT unnest(range(1, 25)) AS k)
