-- Exact lower median age per state (element ceil(n/2), NULL ages last).
WITH aged AS (
    SELECT state,
           CAST(floor(datediff('day', dob, COALESCE(dod, DATE '2010-01-01')) / 365.0) AS INTEGER) AS age
    FROM bene_2010
),
ranked AS (
    SELECT state, age,
           row_number() OVER (PARTITION BY state ORDER BY age ASC NULLS LAST) AS pos,
           COUNT(*) OVER (PARTITION BY state) AS n
    FROM aged
)
SELECT state, n, age AS median_age
FROM ranked
WHERE pos = (n + 1) // 2
