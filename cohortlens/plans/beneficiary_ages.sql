-- Age at death and age at 2010-01-01 (age at death for the deceased) per row.
SELECT bene_id, dob, dod,
       CAST(floor(datediff('day', dob, dod) / 365.0) AS INTEGER) AS age_at_death,
       CAST(floor(datediff('day', dob, COALESCE(dod, DATE '2010-01-01')) / 365.0) AS INTEGER) AS age_as_of
FROM bene_2010
