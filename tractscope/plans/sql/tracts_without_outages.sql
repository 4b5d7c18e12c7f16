-- Surveyed tracts with no geocoded outage.
SELECT DISTINCT GEOID FROM profile WHERE GEOID IS NOT NULL
  AND GEOID NOT IN (SELECT GEOID FROM geocoded WHERE GEOID IS NOT NULL)
