-- Per-column summary of the flagship train rows.
SELECT variable, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
  (SELECT count(*) FROM train) - count(value) AS n_null
FROM train_long GROUP BY variable
