-- Four equal-count tiles of age (NULL ages last), summarised per tile.
WITH aged AS (
    SELECT CAST(floor(datediff('day', dob, COALESCE(dod, DATE '2010-01-01')) / 365.0) AS INTEGER) AS age
    FROM bene_2010
),
tiled AS (
    SELECT age, ntile(4) OVER (ORDER BY age ASC NULLS LAST) AS tile FROM aged
)
SELECT CAST(tile AS INTEGER) AS tile,
       COUNT(*) AS rows,
       MIN(age) AS min_age,
       MAX(age) AS max_age,
       COUNT(*) FILTER (WHERE age IS NULL) AS nulls
FROM tiled
GROUP BY tile
