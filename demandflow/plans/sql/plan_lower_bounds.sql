-- w = 0 lower bound of every capacity-feasible set of up to four hubs per month.
WITH c AS (SELECT * FROM (__hub_cost_matrix__)),
dem AS (SELECT * FROM (__period_destination_demand__)),
cap AS (SELECT * FROM (__hub_capacity__)),
f AS (SELECT DISTINCT facility FROM c),
sets AS (
  SELECT [a.facility] AS hubs FROM f a
  UNION ALL SELECT [a.facility, b.facility] FROM f a JOIN f b ON a.facility < b.facility
  UNION ALL SELECT [a.facility, b.facility, x.facility] FROM f a JOIN f b ON a.facility < b.facility
    JOIN f x ON b.facility < x.facility
  UNION ALL SELECT [a.facility, b.facility, x.facility, y.facility] FROM f a JOIN f b ON a.facility < b.facility
    JOIN f x ON b.facility < x.facility JOIN f y ON x.facility < y.facility
),
members AS (SELECT hubs, unnest(hubs) AS facility FROM sets),
best AS (SELECT m.hubs, c.destination, min(c.unit_cost) AS cmin FROM members m JOIN c USING (facility) GROUP BY ALL)
SELECT cap.month_idx, b.hubs, CAST(len(b.hubs) AS INTEGER) AS n_hubs,
  500.0 * len(b.hubs) + sum(coalesce(dem.demand, 0.0) * b.cmin) AS bound
FROM best b CROSS JOIN cap LEFT JOIN dem ON dem.month_idx = cap.month_idx AND dem.destination = b.destination
WHERE len(b.hubs) * cap.capacity >= cap.total_demand
GROUP BY cap.month_idx, b.hubs
