-- Mean stored scores per (model, dataset, context, horizon) over runs and batch sizes.
WITH parsed AS (
  SELECT *, CAST(regexp_extract(trim(setting), '^([0-9]+)_([0-9]+)(_([0-9]+))?$', 1) AS INTEGER) AS context,
    CAST(regexp_extract(trim(setting), '^([0-9]+)_([0-9]+)(_([0-9]+))?$', 2) AS INTEGER) AS horizon
  FROM model_scores WHERE regexp_full_match(trim(setting), '([0-9]+)_([0-9]+)(_([0-9]+))?')
)
SELECT model, dataset, context, horizon, count(*) AS runs, avg(mase) AS mase, avg(mae) AS mae, avg(rmse) AS rmse,
  avg(smape) AS smape
FROM parsed GROUP BY ALL
