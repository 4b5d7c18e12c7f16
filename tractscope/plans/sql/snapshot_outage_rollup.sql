-- Per-outage rollup of the whole feed, copies counted once.
WITH s AS (SELECT DISTINCT outage_id, scraped_at, est_cust_affected, latitude, longitude, regionName, cause FROM outage_snapshots),
a AS (
  SELECT outage_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(DISTINCT scraped_at) AS n_scrapes,
    min(est_cust_affected) AS min_cust, max(est_cust_affected) AS max_cust,
    arg_max(latitude, scraped_at) AS latitude, arg_max(longitude, scraped_at) AS longitude,
    arg_max(regionName, scraped_at) AS regionName, arg_max(cause, scraped_at) AS cause
  FROM s GROUP BY outage_id
)
SELECT outage_id, first_seen, last_seen, n_scrapes,
  (epoch_us(last_seen) - epoch_us(first_seen)) / 3.6e9 AS possible_duration_hours, min_cust, max_cust,
  latitude, longitude, regionName, cause,
  CAST(epoch_us(last_seen) < (SELECT max(epoch_us(scraped_at)) FROM s) - 600000000 AS INTEGER) AS probably_ended
FROM a
