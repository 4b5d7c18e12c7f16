-- Education feature set per tract (prelude in survey_values.sql).
SELECT * FROM education
