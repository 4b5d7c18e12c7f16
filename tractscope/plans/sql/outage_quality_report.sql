-- Rows removed or flagged at each validation check.
SELECT 'repeated_rows' AS "check", (SELECT count(*) FROM outage_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM outage_records)) AS rows
UNION ALL SELECT 'superseded_landings', (SELECT count(*) FROM (SELECT DISTINCT * FROM outage_records)) - (SELECT count(DISTINCT outage_id) FROM outage_records)
UNION ALL SELECT 'not_ended', (SELECT count(*) FROM rec WHERE rn = 1 AND probably_ended <> 1)
UNION ALL SELECT 'no_location', (SELECT count(*) FROM clean WHERE issue = 'no_location')
UNION ALL SELECT 'bad_duration', (SELECT count(*) FROM clean WHERE issue = 'bad_duration')
UNION ALL SELECT 'bad_customers', (SELECT count(*) FROM clean WHERE issue = 'bad_customers')
UNION ALL SELECT 'outside_tracts', (SELECT count(*) FROM clean c WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.outage_id = c.outage_id))
UNION ALL SELECT 'multi_tract', (SELECT count(*) FROM (SELECT outage_id FROM matched GROUP BY outage_id HAVING count(*) >= 2))
