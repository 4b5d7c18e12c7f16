-- Promised restoration times against the real end, by region and whole hours since the start.
WITH scrapes AS (
  SELECT DISTINCT outage_id, scraped_at, lower(trim(regionName)) AS region, current_etor FROM outage_snapshots
), spans AS (
  SELECT outage_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen FROM scrapes GROUP BY outage_id
), errors AS (
  SELECT region, (epoch_us(scraped_at) - epoch_us(first_seen)) // 3600000000 AS hours_out,
         (epoch_us(current_etor) - epoch_us(last_seen)) / 3.6e9 AS error
  FROM scrapes JOIN spans USING (outage_id)
  WHERE current_etor IS NOT NULL
    AND last_seen < (SELECT max(last_seen) FROM spans) - INTERVAL 10 MINUTE
)
SELECT region, hours_out, count(*) AS estimates, median(error) AS median_error_hours,
       avg(abs(error)) AS mean_abs_error_hours, avg(CASE WHEN error < 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM errors GROUP BY region, hours_out
