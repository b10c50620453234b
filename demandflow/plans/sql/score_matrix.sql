-- Mean scores on datasets that every model of their (context, horizon) cell has a MASE mean for.
WITH m AS (SELECT * FROM (__mean_scores__)),
need AS (SELECT context, horizon, count(DISTINCT model) AS k FROM m GROUP BY ALL),
have AS (SELECT context, horizon, dataset, count(DISTINCT model) FILTER (WHERE mase IS NOT NULL) AS k FROM m GROUP BY ALL)
SELECT m.dataset, m.model, m.context, m.horizon, m.runs, m.mase, m.mae, m.rmse, m.smape
FROM m JOIN have USING (context, horizon, dataset) JOIN need USING (context, horizon) WHERE have.k = need.k
