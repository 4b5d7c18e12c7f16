-- Ordered covariate pairs with |r| > 0.6 on the train rows.
WITH p AS (
  SELECT a.variable AS x, b.variable AS y,
    CASE WHEN regr_count(b.value, a.value) >= 2 AND regr_sxx(b.value, a.value) > 0 AND regr_syy(b.value, a.value) > 0
      THEN regr_sxy(b.value, a.value) / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)) END AS r
  FROM (SELECT row_number() OVER () AS rid, * FROM train) t0,
    LATERAL (SELECT * FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (GEOID, median_outage_duration_hr, above_median_cust_affected))::DOUBLE FROM (SELECT t0.*)) ON COLUMNS(*) INTO NAME variable VALUE value)) a,
    LATERAL (SELECT * FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (GEOID, median_outage_duration_hr, above_median_cust_affected))::DOUBLE FROM (SELECT t0.*)) ON COLUMNS(*) INTO NAME variable VALUE value)) b
  WHERE a.variable <> b.variable
  GROUP BY a.variable, b.variable
)
SELECT x, y, r FROM p WHERE abs(r) > 0.6
