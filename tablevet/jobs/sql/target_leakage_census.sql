-- Absolute Pearson correlation of each numeric census feature with the coded income.
WITH codes AS (SELECT income, row_number() OVER (ORDER BY income COLLATE "C") - 1 AS code FROM (SELECT DISTINCT income FROM census_records WHERE income IS NOT NULL)),
t AS (
SELECT 'age' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "age"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE))
UNION ALL
SELECT 'fnlwgt' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "fnlwgt"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE))
UNION ALL
SELECT 'weight_copy' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "weight_copy"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE))
UNION ALL
SELECT 'education_years' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "education_years"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE))
UNION ALL
SELECT 'capital_gain' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "capital_gain"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE))
UNION ALL
SELECT 'capital_loss' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "capital_loss"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE))
UNION ALL
SELECT 'hours_per_week' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "hours_per_week"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE))
UNION ALL
SELECT 'tax_bracket' AS "column", CASE WHEN var_pop(v) > 0 AND var_pop(y) > 0 THEN abs(corr(v, y)) END AS abs_corr
FROM (SELECT "tax_bracket"::DOUBLE AS v, m.code::DOUBLE AS y FROM census_records c JOIN codes m ON c.income = m.income
      WHERE "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE))
)
SELECT "column", abs_corr, coalesce(abs_corr > 0.9, false) AS is_leak FROM t
