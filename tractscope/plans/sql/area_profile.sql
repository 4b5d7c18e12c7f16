-- The merged 25-column demographic profile (prelude in survey_values.sql).
SELECT * FROM profile
