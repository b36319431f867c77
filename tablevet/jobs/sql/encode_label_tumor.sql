-- Tumor class coded 0..K-1 in code-point order of the distinct classes.
WITH m AS (SELECT class, (row_number() OVER (ORDER BY class COLLATE "C") - 1)::INTEGER AS code FROM (SELECT DISTINCT class FROM tumor_cases WHERE class IS NOT NULL))
SELECT t.case_id, t.class, m.code AS label_code, (SELECT count(*) FROM m)::INTEGER AS n_classes FROM tumor_cases t LEFT JOIN m ON t.class = m.class
