-- Four-week history totals per route counted back from its last history week.
WITH hist AS (SELECT unique_id, ds, y FROM (__model_splits__) WHERE split <> 'test'),
blk AS (SELECT unique_id, ds, y, (row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) - 1) // 4 + 1 AS block FROM hist)
SELECT unique_id, CAST(block AS INTEGER) AS block, max(ds) AS block_end, sum(y) AS total
FROM blk GROUP BY unique_id, block HAVING count(*) = 4
