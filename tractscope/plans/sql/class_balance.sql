-- Row count and share per class.
SELECT above_median_cust_affected AS class, count(*) AS rows, count(*) / (SELECT count(*) FROM ctrain) AS share
FROM ctrain GROUP BY 1
