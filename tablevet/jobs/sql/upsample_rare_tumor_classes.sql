-- Rare tumor classes brought up to five rows by cycling copies; originals kept.
WITH c AS (SELECT class, count(*) AS r FROM tumor_cases WHERE class IS NOT NULL GROUP BY 1),
rare AS (SELECT * FROM c WHERE r < 5),
pos AS (SELECT t.*, rare.r, row_number() OVER (PARTITION BY t.class ORDER BY case_id) - 1 AS p FROM tumor_cases t JOIN rare ON t.class = rare.class),
copies AS (SELECT pos.case_id, pos.class, (k // r + 1)::INTEGER AS copy_no FROM pos, range(0, 5) AS g(k) WHERE k < 5 - r AND k % r = p)
SELECT case_id, class, copy_no, (SELECT count(*) FROM rare)::INTEGER AS n_rare_classes FROM (
  SELECT case_id, class, 0 AS copy_no FROM tumor_cases UNION ALL SELECT * FROM copies)
