-- Positional train / val / test split of the sparse panel (val_len = test_len = 1).
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS pos, count(*) OVER (PARTITION BY unique_id) AS n
  FROM (__weekly_route_panel__)
)
SELECT unique_id, ds, y, total_items,
  CASE WHEN pos <= greatest(1, n - 2) THEN 'train'
       WHEN pos <= least(n, greatest(1, n - 2) + 1) THEN 'val' ELSE 'test' END AS split
FROM p
