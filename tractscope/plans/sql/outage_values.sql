-- Shared prelude: clean extract, brute-force geocoding over every ring edge, flagship table and split.
rec AS (
  SELECT outage_id, extracted_at, probably_ended,
    CASE WHEN isnan(possible_duration_hours) THEN NULL ELSE possible_duration_hours END AS dur,
    CASE WHEN isnan(min_estCustAffected) THEN NULL ELSE min_estCustAffected END AS mn,
    CASE WHEN isnan(max_estCustAffected) THEN NULL ELSE max_estCustAffected END AS mx,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon,
    row_number() OVER (PARTITION BY outage_id ORDER BY extracted_at DESC) AS rn
  FROM outage_records
),
clean AS (
  SELECT outage_id, dur AS outage_duration_hr, (mn + mx) / 2 AS mean_cust_affected, lat AS latitude, lon AS longitude,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_location'
         WHEN dur IS NULL OR dur < 0 THEN 'bad_duration'
         WHEN mn IS NULL OR mx IS NULL OR mn > mx THEN 'bad_customers' END AS issue
  FROM rec WHERE rn = 1 AND probably_ended = 1
),
ring_rows AS (SELECT GEOID, unnest(rings) AS ring FROM tract_shapes),
edges AS (
  SELECT GEOID, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS bx, ring[i + 1].y AS "by"
  FROM ring_rows, range(1, len(ring)) t(i)
),
hits AS (
  SELECT c.outage_id, e.GEOID,
    count(*) FILTER (WHERE ((e.ay > c.latitude) <> (e."by" > c.latitude))
      AND c.longitude < (e.bx - e.ax) * (c.latitude - e.ay) / (e."by" - e.ay) + e.ax) AS crossings,
    bool_or((e.bx - e.ax) * (c.latitude - e.ay) - (e."by" - e.ay) * (c.longitude - e.ax) = 0
      AND c.longitude BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
      AND c.latitude BETWEEN least(e.ay, e."by") AND greatest(e.ay, e."by")) AS on_edge
  FROM clean c, edges e WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
  GROUP BY c.outage_id, e.GEOID
),
matched AS (SELECT outage_id, GEOID FROM hits WHERE on_edge OR crossings % 2 = 1),
geocoded AS (
  SELECT c.outage_id, m.GEOID, c.outage_duration_hr, c.mean_cust_affected
  FROM clean c LEFT JOIN matched m USING (outage_id)
),
roll AS (
  SELECT GEOID, count(*) AS n, median(outage_duration_hr) AS d, median(mean_cust_affected) AS m
  FROM geocoded GROUP BY GEOID
),
aet AS (
  SELECT roll.GEOID, coalesce(d, 0) AS median_outage_duration_hr,
    CAST(CASE WHEN m > (SELECT median(m) FROM roll WHERE m IS NOT NULL) THEN 1 ELSE 0 END AS INTEGER) AS above_median_cust_affected,
    p.* EXCLUDE (GEOID, land_area_sq_km), n / nullif(p.land_area_sq_km, 0) AS n_outages_sq_km
  FROM roll LEFT JOIN profile p ON roll.GEOID = p.GEOID
),
ranked AS (
  SELECT GEOID, row_number() OVER (ORDER BY md5('572:' || coalesce(GEOID, '')), GEOID NULLS LAST) AS r,
    count(*) OVER () AS n FROM aet
),
splits AS (SELECT GEOID, CASE WHEN r <= floor(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ranked)
