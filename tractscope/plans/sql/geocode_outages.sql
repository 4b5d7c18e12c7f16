-- Outages joined to every tract whose rings cover the point (brute force over all edges).
SELECT * FROM geocoded
