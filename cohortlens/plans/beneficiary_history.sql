-- One record per person: personal data as last known, totals of each year's
-- largest amount, and the first year of each condition.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
last_known AS (
    SELECT bene_id, 'sex' AS part, year, MIN(sex) AS value FROM years WHERE sex IS NOT NULL GROUP BY ALL
    UNION ALL SELECT bene_id, 'race', year, MIN(race) FROM years WHERE race IS NOT NULL GROUP BY ALL
    UNION ALL SELECT bene_id, 'state', year, MIN(state) FROM years WHERE state IS NOT NULL GROUP BY ALL
    UNION ALL SELECT bene_id, 'dob', year, CAST(MIN(dob) AS VARCHAR) FROM years WHERE dob IS NOT NULL GROUP BY ALL
),
parts AS (
    SELECT bene_id,
           MAX(value) FILTER (WHERE part = 'sex') AS sex,
           MAX(value) FILTER (WHERE part = 'race') AS race,
           MAX(value) FILTER (WHERE part = 'state') AS state,
           CAST(MAX(value) FILTER (WHERE part = 'dob') AS DATE) AS dob
    FROM (SELECT *, row_number() OVER (PARTITION BY bene_id, part ORDER BY year DESC) AS newest FROM last_known)
    WHERE newest = 1 GROUP BY bene_id
),
amounts AS (
    SELECT bene_id, SUM(inpatient) AS inpatient_total, SUM(outpatient) AS outpatient_total, SUM(payer) AS primary_payer_total
    FROM (SELECT bene_id, year, MAX(inpatient_reimbursement) AS inpatient,
                 MAX(outpatient_beneficiary_responsibility) AS outpatient, MAX(primary_payer_reimbursement) AS payer
          FROM years GROUP BY bene_id, year)
    GROUP BY bene_id
)
SELECT y.bene_id, list_sort(list(DISTINCT y.year)) AS years, ANY_VALUE(p.sex) AS sex, ANY_VALUE(p.race) AS race,
       ANY_VALUE(p.state) AS state, ANY_VALUE(p.dob) AS dob, MIN(y.dod) AS dod,
       COUNT(DISTINCT y.dob) > 1 OR COUNT(DISTINCT y.dod) > 1 AS dates_conflict,
       ANY_VALUE(inpatient_total) AS inpatient_total, ANY_VALUE(outpatient_total) AS outpatient_total,
       ANY_VALUE(primary_payer_total) AS primary_payer_total,
       MIN(y.year) FILTER (WHERE y.end_stage_renal_disease) AS end_stage_renal_disease_since,
       MIN(y.year) FILTER (WHERE y.alzheimers_related_senile) AS alzheimers_related_senile_since,
       MIN(y.year) FILTER (WHERE y.heart_failure) AS heart_failure_since,
       MIN(y.year) FILTER (WHERE y.chronic_kidney) AS chronic_kidney_since,
       MIN(y.year) FILTER (WHERE y.cancer) AS cancer_since,
       MIN(y.year) FILTER (WHERE y.chronic_obstructive_pulmonary) AS chronic_obstructive_pulmonary_since,
       MIN(y.year) FILTER (WHERE y.depression) AS depression_since,
       MIN(y.year) FILTER (WHERE y.diabetes) AS diabetes_since,
       MIN(y.year) FILTER (WHERE y.ischemic_heart) AS ischemic_heart_since,
       MIN(y.year) FILTER (WHERE y.osteoporosis) AS osteoporosis_since,
       MIN(y.year) FILTER (WHERE y.rheumatoid_osteo_arthritis) AS rheumatoid_osteo_arthritis_since,
       MIN(y.year) FILTER (WHERE y.stroke_ischemic_attack) AS stroke_ischemic_attack_since
FROM years y LEFT JOIN parts p USING (bene_id) JOIN amounts a USING (bene_id)
GROUP BY y.bene_id
