-- 100-bin histogram of median duration on the train rows.
WITH v AS (SELECT median_outage_duration_hr AS v FROM train WHERE median_outage_duration_hr IS NOT NULL),
ab AS (SELECT min(v) AS a, max(v) AS b, (max(v) - min(v)) / 99 AS w FROM v),
binned AS (
  SELECT CASE WHEN w = 0 THEN 0 ELSE greatest(0, least(99, CAST(ceil((v - a) / w - 0.5) AS INTEGER))) END AS bin
  FROM v, ab
)
SELECT CAST(i AS INTEGER) AS bin, a + (i - 0.5) * w AS lower, a + (i + 0.5) * w AS upper,
  (SELECT count(*) FROM binned WHERE bin = i) AS rows
FROM range(100) t(i), ab WHERE a IS NOT NULL
