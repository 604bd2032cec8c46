-- Product-limit survival per month of everyone in the 2008 table, and of the
-- persons with each condition that year.
WITH years AS (
    SELECT 2008 AS year, * FROM bene_2008
    UNION ALL SELECT 2009, * FROM bene_2009
    UNION ALL SELECT 2010, * FROM bene_2010
),
persons AS (
    SELECT bene_id, MIN(dod) AS dod,
           COALESCE(MIN(dod), make_date(MAX(year), 12, 31)) AS last_day
    FROM years GROUP BY bene_id
    HAVING MIN(dod) IS NULL OR MIN(dod) >= DATE '2008-01-01'
),
melted AS (
    SELECT * FROM (SELECT bene_id, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2008)
    UNPIVOT (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
members AS (
    SELECT DISTINCT condition, bene_id FROM melted WHERE flag
    UNION ALL SELECT DISTINCT 'all', bene_id FROM bene_2008
),
conditions AS (SELECT unnest(string_split('all, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack', ', ')) AS condition),
months AS (SELECT CAST(unnest(generate_series(DATE '2008-01-01', DATE '2010-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
counts AS (
    SELECT c.condition, m.month,
           COUNT(p.bene_id) FILTER (WHERE p.last_day >= m.month) AS at_risk,
           COUNT(p.bene_id) FILTER (WHERE date_trunc('month', p.dod) = m.month) AS deaths
    FROM conditions c CROSS JOIN months m
    LEFT JOIN members b ON b.condition = c.condition
    LEFT JOIN persons p ON p.bene_id = b.bene_id
    GROUP BY c.condition, m.month
)
SELECT condition, month, at_risk, deaths,
       CAST(product(CASE WHEN at_risk = 0 THEN 1.0 ELSE 1 - deaths / at_risk END)
            OVER (PARTITION BY condition ORDER BY month) AS DOUBLE) AS survival
FROM counts
