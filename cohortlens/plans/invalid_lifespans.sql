-- Rows whose birth date is missing or whose death precedes birth.
SELECT bene_id, dob, dod,
       CASE WHEN dob IS NULL THEN 'missing_dob' ELSE 'death_before_birth' END AS reason
FROM bene_2010
WHERE dob IS NULL OR dod < dob
