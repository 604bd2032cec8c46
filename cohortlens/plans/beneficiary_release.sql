-- Rows whose sex, race, state and age band at least 11 persons share, where needed
-- with the state, then also the race, then also the sex hidden.
WITH spelled AS (
    SELECT *, NULLIF(lower(regexp_replace(sex, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), '') AS s,
           NULLIF(lower(regexp_replace(race, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), '') AS r,
           NULLIF(upper(regexp_replace(state, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), '') AS t,
           CAST(10 * floor(floor(datediff('day', dob, DATE '2010-01-01') / 365.0) / 10) AS INTEGER) AS age_band
    FROM bene_2010
),
g1 AS (SELECT s, r, t, age_band, COUNT(DISTINCT bene_id) >= 11 AS ok1 FROM spelled GROUP BY ALL),
r1 AS (
    SELECT spelled.*, ok1 FROM spelled JOIN g1 ON spelled.s IS NOT DISTINCT FROM g1.s AND spelled.r IS NOT DISTINCT FROM g1.r
        AND spelled.t IS NOT DISTINCT FROM g1.t AND spelled.age_band IS NOT DISTINCT FROM g1.age_band
),
g2 AS (SELECT s, r, age_band, COUNT(DISTINCT bene_id) >= 11 AS ok2 FROM r1 WHERE NOT ok1 GROUP BY ALL),
r2 AS (
    SELECT r1.*, ok2 FROM r1 JOIN g2 ON r1.s IS NOT DISTINCT FROM g2.s AND r1.r IS NOT DISTINCT FROM g2.r
        AND r1.age_band IS NOT DISTINCT FROM g2.age_band
    WHERE NOT ok1
),
g3 AS (SELECT s, age_band, COUNT(DISTINCT bene_id) >= 11 AS ok3 FROM r2 WHERE NOT ok2 GROUP BY ALL),
r3 AS (
    SELECT r2.*, ok3 FROM r2 JOIN g3 ON r2.s IS NOT DISTINCT FROM g3.s AND r2.age_band IS NOT DISTINCT FROM g3.age_band
    WHERE NOT ok2
),
g4 AS (SELECT age_band, COUNT(DISTINCT bene_id) >= 11 AS ok4 FROM r3 WHERE NOT ok3 GROUP BY ALL),
released AS (
    SELECT s AS sex, r AS race, t AS state, * EXCLUDE (s, r, t, sex, race, state, ok1) FROM r1 WHERE ok1
    UNION ALL BY NAME SELECT s AS sex, r AS race, * EXCLUDE (s, r, t, sex, race, state, ok1, ok2) FROM r2 WHERE ok2
    UNION ALL BY NAME SELECT s AS sex, * EXCLUDE (s, r, t, sex, race, state, ok1, ok2, ok3) FROM r3 WHERE ok3
    UNION ALL BY NAME SELECT r3.* EXCLUDE (s, r, t, sex, race, state, ok1, ok2, ok3)
        FROM r3 JOIN g4 ON r3.age_band IS NOT DISTINCT FROM g4.age_band WHERE NOT ok3 AND ok4
)
SELECT sex, race, state, age_band, dod IS NOT NULL AS deceased,
       part_a_coverage_months, hmo_coverage_months, inpatient_reimbursement, outpatient_beneficiary_responsibility, primary_payer_reimbursement,
       end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack
FROM released
