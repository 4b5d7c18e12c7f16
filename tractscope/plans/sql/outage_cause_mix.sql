-- Share of each tract's ended outages by cause (prelude in outage_values.sql).
WITH latest_cause AS (
  SELECT outage_id, cause FROM (
    SELECT outage_id, cause, row_number() OVER (PARTITION BY outage_id ORDER BY extracted_at DESC) AS rn
    FROM outage_records) WHERE rn = 1
),
per AS (
  SELECT g.GEOID, lc.cause, count(*) AS n_outages
  FROM geocoded g JOIN latest_cause lc USING (outage_id)
  GROUP BY g.GEOID, lc.cause
)
SELECT GEOID, cause, n_outages, CAST(sum(n_outages) OVER (PARTITION BY GEOID) AS BIGINT) AS tract_outages,
       n_outages / sum(n_outages) OVER (PARTITION BY GEOID) AS share
FROM per
