-- Forecast demand per planning month and destination region.
SELECT month_idx, split_part(unique_id, '_', 2) AS destination, sum(yhat) AS demand
FROM (__forecast_future_route_demand__) GROUP BY ALL
