-- Customer-hours per region and UTC day; a count holds until the outage's next scrape.
WITH s AS (SELECT DISTINCT outage_id, scraped_at, est_cust_affected, regionName FROM outage_snapshots),
f AS (
  SELECT lower(regexp_replace(regionName, '^\s+|\s+$', '', 'g')) AS region, epoch_us(scraped_at) AS a,
    epoch_us(lead(scraped_at) OVER w) AS b, last_value(est_cust_affected IGNORE NULLS) OVER w AS c
  FROM s WINDOW w AS (PARTITION BY outage_id ORDER BY scraped_at)
),
d AS (
  SELECT region, c, day, least(b, (day + 1) * 86400000000) - greatest(a, day * 86400000000) AS us
  FROM (SELECT *, unnest(range(a // 86400000000, b // 86400000000 + 1)) AS day FROM f WHERE b IS NOT NULL)
)
SELECT region, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, sum(us) / 3.6e9 AS outage_hours,
  coalesce(sum(us::DOUBLE * c), 0) / 3.6e9 AS customer_hours, coalesce(sum(us) FILTER (WHERE c IS NULL), 0) / 3.6e9 AS unknown_hours
FROM d WHERE us > 0 GROUP BY region, day
