-- Flagship rows with any NULL, ranked by white share (desc, nulls last) then GEOID.
SELECT GEOID, null_columns,
  row_number() OVER (ORDER BY prop_white DESC NULLS LAST, GEOID ASC NULLS LAST) AS rank
FROM (
  SELECT GEOID, prop_white, CAST(
    CAST(GEOID IS NULL AS INTEGER) +
    CAST(median_outage_duration_hr IS NULL AS INTEGER) +
    CAST(above_median_cust_affected IS NULL AS INTEGER) +
    CAST(prop_white IS NULL AS INTEGER) +
    CAST(prop_black_or_african_american IS NULL AS INTEGER) +
    CAST(prop_american_indian_and_alaska_native IS NULL AS INTEGER) +
    CAST(prop_asian IS NULL AS INTEGER) +
    CAST(prop_native_hawaiian_and_other_pacific_islander IS NULL AS INTEGER) +
    CAST(prop_some_other_race IS NULL AS INTEGER) +
    CAST(prop_multi_racial IS NULL AS INTEGER) +
    CAST(prop_latino IS NULL AS INTEGER) +
    CAST(pop_density_sq_km IS NULL AS INTEGER) +
    CAST(prop_eli IS NULL AS INTEGER) +
    CAST(prop_hi IS NULL AS INTEGER) +
    CAST(prop_li IS NULL AS INTEGER) +
    CAST(prop_mi IS NULL AS INTEGER) +
    CAST(prop_vli IS NULL AS INTEGER) +
    CAST(prop_college IS NULL AS INTEGER) +
    CAST(prop_high_school IS NULL AS INTEGER) +
    CAST(prop_less_than_hs IS NULL AS INTEGER) +
    CAST(prop_owner IS NULL AS INTEGER) +
    CAST(prop_renter IS NULL AS INTEGER) +
    CAST(rental_vacancy_rate IS NULL AS INTEGER) +
    CAST(owner_vacancy_rate IS NULL AS INTEGER) +
    CAST(prop_rural IS NULL AS INTEGER) +
    CAST(prop_urban IS NULL AS INTEGER) +
    CAST(n_outages_sq_km IS NULL AS INTEGER) AS INTEGER) AS null_columns
  FROM aet
) WHERE null_columns > 0
