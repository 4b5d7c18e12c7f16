-- Mean of each feature-family variable per outage-size class.
SELECT class, CASE
    WHEN variable IN ('prop_eli', 'prop_hi', 'prop_li', 'prop_mi', 'prop_vli') THEN 'income'
    WHEN variable IN ('prop_college', 'prop_high_school', 'prop_less_than_hs') THEN 'education'
    WHEN variable IN ('prop_owner', 'prop_renter') THEN 'tenure'
    WHEN variable IN ('rental_vacancy_rate', 'owner_vacancy_rate') THEN 'vacancy'
    ELSE 'race' END AS family, variable, avg(value) AS mean
FROM ctrain_long
WHERE variable NOT IN ('pop_density_sq_km', 'n_outages_sq_km', 'prop_rural', 'prop_urban')
GROUP BY class, variable
