-- Shared prelude: flagship train rows and the complete classification / regression train rows.
train AS (
  SELECT a.* FROM aet a JOIN splits s ON a.GEOID IS NOT DISTINCT FROM s.GEOID WHERE s.split = 'train'
),
ctrain AS (
  SELECT * FROM train WHERE above_median_cust_affected IS NOT NULL
    AND COLUMNS(lambda c: c IN ('prop_white', 'prop_black_or_african_american', 'prop_american_indian_and_alaska_native', 'prop_asian', 'prop_native_hawaiian_and_other_pacific_islander', 'prop_some_other_race', 'prop_multi_racial', 'prop_latino', 'pop_density_sq_km', 'prop_eli', 'prop_hi', 'prop_li', 'prop_mi', 'prop_vli', 'prop_college', 'prop_high_school', 'prop_less_than_hs', 'prop_owner', 'prop_renter', 'rental_vacancy_rate', 'owner_vacancy_rate', 'prop_rural', 'prop_urban', 'n_outages_sq_km')) IS NOT NULL
),
rtrain AS (
  SELECT * FROM train WHERE median_outage_duration_hr IS NOT NULL
    AND COLUMNS(lambda c: c IN ('prop_black_or_african_american', 'prop_american_indian_and_alaska_native', 'prop_asian', 'prop_native_hawaiian_and_other_pacific_islander', 'prop_some_other_race', 'prop_multi_racial', 'prop_latino', 'pop_density_sq_km', 'prop_hi', 'prop_li', 'prop_mi', 'prop_vli', 'prop_high_school', 'prop_less_than_hs', 'prop_renter', 'owner_vacancy_rate', 'prop_urban', 'n_outages_sq_km')) IS NOT NULL
),
train_long AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (GEOID))::DOUBLE FROM train) ON COLUMNS(*) INTO NAME variable VALUE value
),
ctrain_long AS (
  UNPIVOT (SELECT above_median_cust_affected AS class, COLUMNS(lambda c: c IN ('prop_white', 'prop_black_or_african_american', 'prop_american_indian_and_alaska_native', 'prop_asian', 'prop_native_hawaiian_and_other_pacific_islander', 'prop_some_other_race', 'prop_multi_racial', 'prop_latino', 'pop_density_sq_km', 'prop_eli', 'prop_hi', 'prop_li', 'prop_mi', 'prop_vli', 'prop_college', 'prop_high_school', 'prop_less_than_hs', 'prop_owner', 'prop_renter', 'rental_vacancy_rate', 'owner_vacancy_rate', 'prop_rural', 'prop_urban', 'n_outages_sq_km'))::DOUBLE FROM ctrain)
  ON COLUMNS(* EXCLUDE (class)) INTO NAME variable VALUE value
)
