-- Heart-failure comorbidity percentages among the deceased for each ten-year
-- band of age at death, plus [100, 101).
WITH bands AS (
    SELECT lo AS lower, CASE WHEN lo = 100 THEN 101 ELSE lo + 10 END AS upper
    FROM range(0, 101, 10) t(lo)
),
aged AS (
    SELECT *, CAST(floor(datediff('day', dob, dod) / 365.0) AS INTEGER) AS age
    FROM bene_2010
    WHERE dod IS NOT NULL
),
counts AS (
    SELECT b.lower, b.upper,
           COUNT(a.age) AS n,
           COUNT(a.age) FILTER (WHERE a.heart_failure AND a.ischemic_heart) AS ih,
           COUNT(a.age) FILTER (WHERE a.heart_failure AND a.diabetes) AS db,
           COUNT(a.age) FILTER (WHERE a.heart_failure AND a.stroke_ischemic_attack) AS st
    FROM bands b
    LEFT JOIN aged a ON a.age >= b.lower AND a.age < b.upper
    GROUP BY b.lower, b.upper
)
SELECT CAST(lower AS INTEGER) AS lower, CAST(upper AS INTEGER) AS upper, n AS deceased,
       CAST(CASE WHEN n > 0 THEN (20000 * ih + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_ih,
       CAST(CASE WHEN n > 0 THEN (20000 * db + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_db,
       CAST(CASE WHEN n > 0 THEN (20000 * st + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_stroke
FROM counts
