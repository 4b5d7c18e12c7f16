-- Shared prelude: 2018 tract survey values, copies counted once, NaN as NULL.
sv AS (
  SELECT DISTINCT GEOID, variable, CASE WHEN isnan(estimate) THEN NULL ELSE estimate END AS estimate
  FROM acs_estimates WHERE year = 2018 AND dataset = 'acs5' AND geography = 'tract'
),
w AS (
  SELECT GEOID,
    bool_or(variable LIKE 'B03002_%') AS has_race,
    bool_or(variable LIKE 'B19001_%') AS has_income,
    bool_or(variable LIKE 'B25003_%') AS has_tenure,
    bool_or(variable LIKE 'B15003_%') AS has_edu,
    bool_or(variable LIKE 'B25004_%') AS has_vac,
    max(estimate) FILTER (WHERE variable = 'B03002_001') AS r_total,
    max(estimate) FILTER (WHERE variable = 'B03002_003') AS r3,
    max(estimate) FILTER (WHERE variable = 'B03002_004') AS r4,
    max(estimate) FILTER (WHERE variable = 'B03002_005') AS r5,
    max(estimate) FILTER (WHERE variable = 'B03002_006') AS r6,
    max(estimate) FILTER (WHERE variable = 'B03002_007') AS r7,
    max(estimate) FILTER (WHERE variable = 'B03002_008') AS r8,
    max(estimate) FILTER (WHERE variable = 'B03002_009') AS r9,
    max(estimate) FILTER (WHERE variable = 'B03002_012') AS r12,
    max(estimate) FILTER (WHERE variable = 'B19001_001') AS i_total,
    max(estimate) FILTER (WHERE variable = 'B25003_001') AS t_total,
    max(estimate) FILTER (WHERE variable = 'B25003_002') AS t_owner,
    max(estimate) FILTER (WHERE variable = 'B25003_003') AS t_renter,
    max(estimate) FILTER (WHERE variable = 'B15003_001') AS e_total,
    max(estimate) FILTER (WHERE variable = 'B25004_002') AS v_for_rent,
    max(estimate) FILTER (WHERE variable = 'B25004_003') AS v_rented,
    max(estimate) FILTER (WHERE variable = 'B25004_004') AS v_for_sale,
    max(estimate) FILTER (WHERE variable = 'B25004_005') AS v_sold
  FROM sv GROUP BY GEOID
),
land AS (
  SELECT GEOID, CASE WHEN isnan(ALAND) THEN NULL ELSE ALAND END / 1000000.0 AS land_area_sq_km FROM tract_shapes
),
bounds AS (
  SELECT name, CASE WHEN regexp_matches(label, 'or more\s*$') THEN 500000.0
    ELSE TRY_CAST(NULLIF(regexp_replace(regexp_extract(label, '.*\$([0-9,]+)', 1), '[^0-9]', '', 'g'), '') AS DOUBLE) END AS bound
  FROM (SELECT DISTINCT name, label FROM variable_catalog WHERE year = 2018 AND dataset = 'acs5')
  WHERE name LIKE 'B19001_%' AND name <> 'B19001_001'
),
county AS (
  SELECT GEOID AS county, max(CASE WHEN isnan(estimate) THEN NULL ELSE estimate END) AS ami FROM acs_estimates
  WHERE year = 2018 AND dataset = 'acs5' AND geography = 'county' AND variable = 'B06011_001' GROUP BY GEOID
),
banded AS (
  SELECT sv.GEOID, coalesce(sv.estimate, 0) AS e,
    CASE WHEN b.bound <= 0.3 * c.ami THEN 'eli' WHEN b.bound <= 0.5 * c.ami THEN 'vli'
         WHEN b.bound <= 0.8 * c.ami THEN 'li' WHEN b.bound <= 1.2 * c.ami THEN 'mi'
         WHEN b.bound > 1.2 * c.ami THEN 'hi' END AS band
  FROM sv JOIN bounds b ON sv.variable = b.name LEFT JOIN county c ON substr(sv.GEOID, 1, 5) = c.county
),
income AS (
  SELECT w.GEOID,
    coalesce(sum(e) FILTER (WHERE band = 'eli') / nullif(any_value(w.i_total), 0), 0) AS prop_eli,
    coalesce(sum(e) FILTER (WHERE band = 'hi') / nullif(any_value(w.i_total), 0), 0) AS prop_hi,
    coalesce(sum(e) FILTER (WHERE band = 'li') / nullif(any_value(w.i_total), 0), 0) AS prop_li,
    coalesce(sum(e) FILTER (WHERE band = 'mi') / nullif(any_value(w.i_total), 0), 0) AS prop_mi,
    coalesce(sum(e) FILTER (WHERE band = 'vli') / nullif(any_value(w.i_total), 0), 0) AS prop_vli
  FROM w LEFT JOIN banded USING (GEOID) WHERE w.has_income GROUP BY w.GEOID
),
edu_groups AS (
  SELECT name, CASE
    WHEN regexp_matches(label, 'Associate''s degree|Bachelor''s degree|Master''s degree|Professional school degree|Doctorate degree') THEN 'college'
    WHEN regexp_matches(label, 'Regular high school diploma|GED or alternative credential|Some college') THEN 'high_school'
    ELSE 'less_than_hs' END AS grp
  FROM (SELECT DISTINCT name, label FROM variable_catalog WHERE year = 2018 AND dataset = 'acs5')
  WHERE name LIKE 'B15003_%' AND name <> 'B15003_001'
),
education AS (
  SELECT w.GEOID,
    coalesce(sum(coalesce(sv.estimate, 0)) FILTER (WHERE g.grp = 'college'), 0) / nullif(any_value(w.e_total), 0) AS prop_college,
    coalesce(sum(coalesce(sv.estimate, 0)) FILTER (WHERE g.grp = 'high_school'), 0) / nullif(any_value(w.e_total), 0) AS prop_high_school,
    coalesce(sum(coalesce(sv.estimate, 0)) FILTER (WHERE g.grp = 'less_than_hs'), 0) / nullif(any_value(w.e_total), 0) AS prop_less_than_hs
  FROM w LEFT JOIN sv ON sv.GEOID = w.GEOID LEFT JOIN edu_groups g ON sv.variable = g.name
  WHERE w.has_edu GROUP BY w.GEOID
),
cc AS (
  SELECT DISTINCT GEOID, variable, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM census_counts WHERE year = 2010 AND sumfile = 'sf1'
),
urban AS (
  SELECT GEOID,
    max(value) FILTER (WHERE variable = 'P002005') / nullif(max(value) FILTER (WHERE variable = 'P002001'), 0) AS prop_rural,
    max(value) FILTER (WHERE variable = 'P002002') / nullif(max(value) FILTER (WHERE variable = 'P002001'), 0) AS prop_urban
  FROM cc GROUP BY GEOID
),
race AS (
  SELECT w.GEOID,
    r3 / nullif(r_total, 0) AS prop_white, r4 / nullif(r_total, 0) AS prop_black_or_african_american,
    r5 / nullif(r_total, 0) AS prop_american_indian_and_alaska_native, r6 / nullif(r_total, 0) AS prop_asian,
    r7 / nullif(r_total, 0) AS prop_native_hawaiian_and_other_pacific_islander, r8 / nullif(r_total, 0) AS prop_some_other_race,
    r9 / nullif(r_total, 0) AS prop_multi_racial, r12 / nullif(r_total, 0) AS prop_latino,
    land.land_area_sq_km, r_total / nullif(land.land_area_sq_km, 0) AS pop_density_sq_km
  FROM w LEFT JOIN land USING (GEOID) WHERE w.has_race
),
tenure AS (
  SELECT GEOID, t_owner / nullif(t_total, 0) AS prop_owner, t_renter / nullif(t_total, 0) AS prop_renter FROM w WHERE has_tenure
),
vacancy AS (
  SELECT GEOID, v_for_rent / nullif(t_renter + v_rented + v_for_rent, 0) AS rental_vacancy_rate,
    v_for_sale / nullif(t_owner + v_sold + v_for_sale, 0) AS owner_vacancy_rate FROM w WHERE has_vac
),
profile AS (
  SELECT race.*, income.* EXCLUDE (GEOID), education.* EXCLUDE (GEOID), tenure.* EXCLUDE (GEOID),
    vacancy.* EXCLUDE (GEOID), urban.* EXCLUDE (GEOID)
  FROM race LEFT JOIN income USING (GEOID) LEFT JOIN education USING (GEOID) LEFT JOIN tenure USING (GEOID)
    LEFT JOIN vacancy USING (GEOID) LEFT JOIN urban USING (GEOID)
)
