-- Hourly load per region from the whole feed, copies counted once.
WITH s AS (
  SELECT DISTINCT lower(trim(regionName)) AS region, date_trunc('hour', scraped_at) AS hour_start, outage_id, scraped_at,
    est_cust_affected FROM outage_snapshots
),
per_scrape AS (
  SELECT region, hour_start, scraped_at, sum(coalesce(est_cust_affected, 0)) AS tot FROM s GROUP BY ALL
),
counts AS (
  SELECT region, hour_start, count(DISTINCT outage_id) AS active_outages, count(*) AS scrapes FROM s GROUP BY ALL
)
SELECT c.region, c.hour_start, c.active_outages, c.scrapes, CAST(max(p.tot) AS BIGINT) AS peak_customers
FROM counts c JOIN per_scrape p USING (region, hour_start)
GROUP BY c.region, c.hour_start, c.active_outages, c.scrapes
