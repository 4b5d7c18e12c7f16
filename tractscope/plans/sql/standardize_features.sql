-- Regression covariates standardized by train mean and sample sd.
WITH l AS (
  UNPIVOT (SELECT GEOID, COLUMNS(lambda c: c IN ('prop_black_or_african_american', 'prop_american_indian_and_alaska_native',
    'prop_asian', 'prop_native_hawaiian_and_other_pacific_islander', 'prop_some_other_race', 'prop_multi_racial',
    'prop_latino', 'pop_density_sq_km', 'prop_hi', 'prop_li', 'prop_mi', 'prop_vli', 'prop_high_school',
    'prop_less_than_hs', 'prop_renter', 'owner_vacancy_rate', 'prop_urban', 'n_outages_sq_km'))::DOUBLE FROM rtrain)
  ON COLUMNS(* EXCLUDE (GEOID)) INTO NAME variable VALUE value
)
SELECT GEOID, variable, (value - avg(value) OVER w) / nullif(stddev_samp(value) OVER w, 0) AS z
FROM l WINDOW w AS (PARTITION BY variable)
