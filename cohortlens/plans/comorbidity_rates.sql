-- Among the deceased aged 60 to 69 at death (365-day years), the percentage
-- with heart failure plus each of three other conditions.
WITH aged AS (
    SELECT *, CAST(floor(datediff('day', dob, dod) / 365.0) AS INTEGER) AS age
    FROM bene_2010
    WHERE dod IS NOT NULL
),
band AS (
    SELECT COUNT(*) AS n,
           COUNT(*) FILTER (WHERE heart_failure AND ischemic_heart) AS ih,
           COUNT(*) FILTER (WHERE heart_failure AND diabetes) AS db,
           COUNT(*) FILTER (WHERE heart_failure AND stroke_ischemic_attack) AS st
    FROM aged
    WHERE age >= 60 AND age < 70
)
SELECT CAST(CASE WHEN n > 0 THEN (20000 * ih + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_ih,
       CAST(CASE WHEN n > 0 THEN (20000 * db + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_db,
       CAST(CASE WHEN n > 0 THEN (20000 * st + n) // (2 * n) / 100.0 END AS DOUBLE) AS perc_hf_stroke
FROM band
