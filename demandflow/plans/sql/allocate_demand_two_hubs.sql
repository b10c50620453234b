-- Cheapest capacity-respecting split of each month's demand between every pair of hubs.
WITH c AS (SELECT * FROM (__hub_cost_matrix__)),
dem AS (SELECT * FROM (__period_destination_demand__) WHERE demand > 0),
cap AS (SELECT * FROM (__hub_capacity__)),
pairs AS (
  SELECT a.facility AS hub_a, b.facility AS hub_b, a.destination, a.unit_cost AS ca, b.unit_cost AS cb
  FROM c a JOIN c b ON a.destination = b.destination AND a.facility < b.facility
),
j AS (
  SELECT p.*, dem.month_idx, dem.demand, cap.total_demand, cap.capacity, p.ca - p.cb AS diff
  FROM pairs p JOIN dem ON p.destination = dem.destination JOIN cap ON cap.month_idx = dem.month_idx
),
w AS (
  SELECT *,
    least(capacity, greatest(total_demand - capacity,
      sum(CASE WHEN diff < 0 THEN demand ELSE 0.0 END) OVER (PARTITION BY month_idx, hub_a, hub_b))) AS load_a,
    coalesce(sum(demand) OVER (PARTITION BY month_idx, hub_a, hub_b ORDER BY diff, destination
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS before
  FROM j
),
per AS (
  SELECT month_idx, hub_a, hub_b, any_value(total_demand) AS t, any_value(capacity) AS s,
    sum(cb * demand + diff * least(demand, greatest(0.0, load_a - before))) AS cost
  FROM w GROUP BY ALL
)
SELECT CAST(month_idx AS INTEGER) AS month_idx, hub_a, hub_b,
  CASE WHEN 2 * s >= t THEN 'Optimal' ELSE 'Infeasible' END AS status,
  CASE WHEN 2 * s >= t THEN cost END AS transport_cost, 1000.0 AS fixed_cost,
  CASE WHEN 2 * s >= t THEN cost + 1000.0 END AS total_cost
FROM per
