-- Local clustering of long and short outages among neighbouring tracts.
WITH hit_tracts AS (SELECT GEOID, median_outage_duration_hr AS d FROM aet WHERE GEOID IS NOT NULL),
corners AS (
  SELECT DISTINCT GEOID, p.x, p.y FROM (SELECT GEOID, unnest(flatten(rings)) AS p FROM tract_shapes)
  WHERE GEOID IN (SELECT GEOID FROM hit_tracts)
),
near AS (SELECT DISTINCT a.GEOID, b.GEOID AS other FROM corners a JOIN corners b ON a.x = b.x AND a.y = b.y AND a.GEOID <> b.GEOID),
overall AS (SELECT avg(d) AS m, stddev_pop(d) AS sd, count(*) AS n, min(d) = max(d) AS flat FROM hit_tracts),
local_sums AS (
  SELECT h.GEOID, any_value(h.d) AS d, 1 + count(o.GEOID) AS k, any_value(h.d) + coalesce(sum(o.d), 0) AS total
  FROM hit_tracts h LEFT JOIN near USING (GEOID) LEFT JOIN hit_tracts o ON o.GEOID = near.other GROUP BY h.GEOID
),
scored AS (
  SELECT GEOID, d, k, CASE WHEN NOT flat AND k < n THEN (total - m * k) / (sd * sqrt((n * k - k * k) / (n - 1.0))) END AS score
  FROM local_sums, overall
)
SELECT GEOID, d AS duration_hr, k - 1 AS neighbours, score AS z,
  CASE WHEN score > 1.959964 THEN 'long' WHEN score < -1.959964 THEN 'short' END AS cluster
FROM scored
