-- For each pair of conditions, the largest primary-payer amount per Part A
-- month count over every row of the sex with most rows having both.
WITH numbered AS (
    SELECT row_number() OVER () AS rid, sex, end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack FROM bene_2010
),
melted AS (
    SELECT * FROM numbered
    UNPIVOT INCLUDE NULLS (flag FOR condition IN (end_stage_renal_disease, alzheimers_related_senile, heart_failure, chronic_kidney, cancer, chronic_obstructive_pulmonary, depression, diabetes, ischemic_heart, osteoporosis, rheumatoid_osteo_arthritis, stroke_ischemic_attack))
),
names AS (SELECT DISTINCT condition FROM melted),
sexes AS (SELECT DISTINCT sex FROM bene_2010),
grid AS (
    SELECT a.condition AS condition_a, b.condition AS condition_b, s.sex
    FROM names a JOIN names b ON a.condition < b.condition CROSS JOIN sexes s
),
hits AS (
    SELECT x.condition AS condition_a, y.condition AS condition_b, x.sex, COUNT(*) AS n
    FROM melted x JOIN melted y ON x.rid = y.rid AND x.condition < y.condition
    WHERE x.flag AND y.flag
    GROUP BY 1, 2, 3
),
winner AS (
    SELECT condition_a, condition_b, sex FROM (
        SELECT g.condition_a, g.condition_b, g.sex,
               row_number() OVER (PARTITION BY g.condition_a, g.condition_b
                                  ORDER BY COALESCE(h.n, 0) DESC, g.sex ASC NULLS LAST) AS r
        FROM grid g
        LEFT JOIN hits h ON g.condition_a = h.condition_a AND g.condition_b = h.condition_b
                        AND g.sex IS NOT DISTINCT FROM h.sex
    ) WHERE r = 1
)
SELECT w.condition_a, w.condition_b, b.sex, b.part_a_coverage_months,
       CAST(MAX(b.primary_payer_reimbursement) AS DOUBLE) AS max_primary_reimb
FROM winner w JOIN bene_2010 b ON b.sex = w.sex
GROUP BY w.condition_a, w.condition_b, b.sex, b.part_a_coverage_months
