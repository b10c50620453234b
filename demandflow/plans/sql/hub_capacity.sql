-- Per-hub capacity per month: max(5, ceil(T / 4 * 1.1 * 1000) / 1000) for months with demand.
SELECT month_idx, sum(demand) AS total_demand,
  greatest(5.0, ceil(sum(demand) / 4 * 1.1 * 1000) / 1000.0) AS capacity
FROM (__period_destination_demand__) GROUP BY month_idx HAVING sum(demand) > 0
