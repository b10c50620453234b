-- The last 560 values of every benchmark series.
SELECT u.series_id, u.dataset, u.pos, u.ds, u.y
FROM (__unpack_benchmark_series__) u JOIN (SELECT series_id, len(target) AS n FROM (__distinct_series__)) USING (series_id)
WHERE u.pos >= n - 560
