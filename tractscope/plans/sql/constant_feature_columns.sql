-- Sample variance of each classification covariate on the train rows.
SELECT variable, var_samp(value) AS variance, coalesce(var_samp(value) > 0, false) AS kept
FROM ctrain_long GROUP BY variable
