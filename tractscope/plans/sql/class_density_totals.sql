-- Total population and outage density per class.
SELECT above_median_cust_affected AS class, sum(pop_density_sq_km) AS total_pop_density,
  sum(n_outages_sq_km) AS total_outage_density FROM ctrain GROUP BY 1
