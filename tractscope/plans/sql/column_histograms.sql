-- Eight equal bins over the range of every numeric column of the train rows.
WITH r AS (SELECT variable, min(value) AS a, max(value) AS b FROM train_long WHERE value IS NOT NULL GROUP BY variable),
e AS (
  SELECT variable, i AS bin, a, b, a + (i - 1) * ((b - a) / 8) AS lower, CASE WHEN i = 8 THEN b ELSE a + i * ((b - a) / 8) END AS upper
  FROM r, range(1, 9) t(i)
)
SELECT variable, CAST(bin AS INTEGER) AS bin, lower, upper,
  (SELECT count(*) FROM train_long t WHERE t.variable = e.variable AND CASE
    WHEN a = b THEN bin = 1 WHEN bin = 1 THEN value <= upper WHEN bin = 8 THEN value > lower ELSE value > lower AND value <= upper END) AS rows
FROM e
