-- Stored survey rows per year and state, copies once.
WITH s AS (SELECT DISTINCT ON (GEOID, dataset, variable, year) * FROM acs_estimates)
SELECT year, state, count(*) AS rows, count(DISTINCT GEOID) AS areas, count(DISTINCT variable) AS variables,
  count(*) FILTER (WHERE estimate IS NULL OR isnan(estimate)) AS missing_estimates
FROM s GROUP BY year, state
