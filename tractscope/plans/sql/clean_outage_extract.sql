-- Clean ended outages with their validation issue.
SELECT * FROM clean
