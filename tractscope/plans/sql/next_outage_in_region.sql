-- The outage that follows each ended outage in its region.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY outage_id ORDER BY extracted_at DESC) AS rn FROM outage_records
),
s AS (
  SELECT outage_id, lower(regexp_replace(regionName, '^\s+|\s+$', '', 'g')) AS region, earliest AS started_at
  FROM latest WHERE rn = 1 AND probably_ended = 1
)
SELECT outage_id, region, started_at, lead(outage_id) OVER w AS next_outage_id,
  (epoch_us(lead(started_at) OVER w) - epoch_us(started_at)) / 3.6e9 AS hours_to_next
FROM s WINDOW w AS (PARTITION BY region ORDER BY started_at, outage_id)
