-- Complete rows of the classification (24 covariates) and regression (18) frames.
SELECT 'classification' AS frame, a.GEOID, s.split, CAST(above_median_cust_affected AS DOUBLE) AS label
FROM aet a JOIN splits s ON a.GEOID IS NOT DISTINCT FROM s.GEOID
WHERE above_median_cust_affected IS NOT NULL AND COLUMNS(* EXCLUDE (GEOID, median_outage_duration_hr, above_median_cust_affected)) IS NOT NULL
UNION ALL
SELECT 'regression', a.GEOID, s.split, median_outage_duration_hr
FROM aet a JOIN splits s ON a.GEOID IS NOT DISTINCT FROM s.GEOID
WHERE median_outage_duration_hr IS NOT NULL AND COLUMNS(* EXCLUDE (GEOID, median_outage_duration_hr, above_median_cust_affected,
  prop_white, prop_eli, prop_college, prop_owner, rental_vacancy_rate, prop_rural)) IS NOT NULL
