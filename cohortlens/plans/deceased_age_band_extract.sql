-- Deceased rows aged 60 to 69 at death (365-day years), with that age.
SELECT *
FROM (
    SELECT *, CAST(floor(datediff('day', dob, dod) / 365.0) AS INTEGER) AS age
    FROM bene_2010
    WHERE dod IS NOT NULL
)
WHERE age >= 60 AND age < 70
