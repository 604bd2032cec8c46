-- Share of rows with a recorded death per ten-year band of age at 2010-01-01.
WITH banded AS (
    SELECT dod,
           CAST(10 * floor(floor(datediff('day', dob, DATE '2010-01-01') / 365.0) / 10) AS INTEGER) AS band
    FROM bene_2010
)
SELECT band, COUNT(*) AS rows, COUNT(dod) AS deaths,
       CAST((20000 * COUNT(dod) + COUNT(*)) // (2 * COUNT(*)) / 100.0 AS DOUBLE) AS percent
FROM banded
GROUP BY band
