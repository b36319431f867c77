-- Spearman correlation of every numeric census feature pair (rows where both present).
SELECT 'age' AS column_a, 'fnlwgt' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "age"::DOUBLE AS x, "fnlwgt"::DOUBLE AS y FROM census_records WHERE "age" IS NOT NULL AND "fnlwgt" IS NOT NULL))
UNION ALL
SELECT 'age' AS column_a, 'weight_copy' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "age"::DOUBLE AS x, "weight_copy"::DOUBLE AS y FROM census_records WHERE "age" IS NOT NULL AND "weight_copy" IS NOT NULL))
UNION ALL
SELECT 'age' AS column_a, 'education_years' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "age"::DOUBLE AS x, "education_years"::DOUBLE AS y FROM census_records WHERE "age" IS NOT NULL AND "education_years" IS NOT NULL))
UNION ALL
SELECT 'age' AS column_a, 'capital_gain' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "age"::DOUBLE AS x, "capital_gain"::DOUBLE AS y FROM census_records WHERE "age" IS NOT NULL AND "capital_gain" IS NOT NULL))
UNION ALL
SELECT 'age' AS column_a, 'capital_loss' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "age"::DOUBLE AS x, "capital_loss"::DOUBLE AS y FROM census_records WHERE "age" IS NOT NULL AND "capital_loss" IS NOT NULL))
UNION ALL
SELECT 'age' AS column_a, 'hours_per_week' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "age"::DOUBLE AS x, "hours_per_week"::DOUBLE AS y FROM census_records WHERE "age" IS NOT NULL AND "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week")))
UNION ALL
SELECT 'age' AS column_a, 'tax_bracket' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "age"::DOUBLE AS x, "tax_bracket"::DOUBLE AS y FROM census_records WHERE "age" IS NOT NULL AND "tax_bracket" IS NOT NULL))
UNION ALL
SELECT 'fnlwgt' AS column_a, 'weight_copy' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "fnlwgt"::DOUBLE AS x, "weight_copy"::DOUBLE AS y FROM census_records WHERE "fnlwgt" IS NOT NULL AND "weight_copy" IS NOT NULL))
UNION ALL
SELECT 'fnlwgt' AS column_a, 'education_years' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "fnlwgt"::DOUBLE AS x, "education_years"::DOUBLE AS y FROM census_records WHERE "fnlwgt" IS NOT NULL AND "education_years" IS NOT NULL))
UNION ALL
SELECT 'fnlwgt' AS column_a, 'capital_gain' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "fnlwgt"::DOUBLE AS x, "capital_gain"::DOUBLE AS y FROM census_records WHERE "fnlwgt" IS NOT NULL AND "capital_gain" IS NOT NULL))
UNION ALL
SELECT 'fnlwgt' AS column_a, 'capital_loss' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "fnlwgt"::DOUBLE AS x, "capital_loss"::DOUBLE AS y FROM census_records WHERE "fnlwgt" IS NOT NULL AND "capital_loss" IS NOT NULL))
UNION ALL
SELECT 'fnlwgt' AS column_a, 'hours_per_week' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "fnlwgt"::DOUBLE AS x, "hours_per_week"::DOUBLE AS y FROM census_records WHERE "fnlwgt" IS NOT NULL AND "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week")))
UNION ALL
SELECT 'fnlwgt' AS column_a, 'tax_bracket' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "fnlwgt"::DOUBLE AS x, "tax_bracket"::DOUBLE AS y FROM census_records WHERE "fnlwgt" IS NOT NULL AND "tax_bracket" IS NOT NULL))
UNION ALL
SELECT 'weight_copy' AS column_a, 'education_years' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "weight_copy"::DOUBLE AS x, "education_years"::DOUBLE AS y FROM census_records WHERE "weight_copy" IS NOT NULL AND "education_years" IS NOT NULL))
UNION ALL
SELECT 'weight_copy' AS column_a, 'capital_gain' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "weight_copy"::DOUBLE AS x, "capital_gain"::DOUBLE AS y FROM census_records WHERE "weight_copy" IS NOT NULL AND "capital_gain" IS NOT NULL))
UNION ALL
SELECT 'weight_copy' AS column_a, 'capital_loss' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "weight_copy"::DOUBLE AS x, "capital_loss"::DOUBLE AS y FROM census_records WHERE "weight_copy" IS NOT NULL AND "capital_loss" IS NOT NULL))
UNION ALL
SELECT 'weight_copy' AS column_a, 'hours_per_week' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "weight_copy"::DOUBLE AS x, "hours_per_week"::DOUBLE AS y FROM census_records WHERE "weight_copy" IS NOT NULL AND "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week")))
UNION ALL
SELECT 'weight_copy' AS column_a, 'tax_bracket' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "weight_copy"::DOUBLE AS x, "tax_bracket"::DOUBLE AS y FROM census_records WHERE "weight_copy" IS NOT NULL AND "tax_bracket" IS NOT NULL))
UNION ALL
SELECT 'education_years' AS column_a, 'capital_gain' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "education_years"::DOUBLE AS x, "capital_gain"::DOUBLE AS y FROM census_records WHERE "education_years" IS NOT NULL AND "capital_gain" IS NOT NULL))
UNION ALL
SELECT 'education_years' AS column_a, 'capital_loss' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "education_years"::DOUBLE AS x, "capital_loss"::DOUBLE AS y FROM census_records WHERE "education_years" IS NOT NULL AND "capital_loss" IS NOT NULL))
UNION ALL
SELECT 'education_years' AS column_a, 'hours_per_week' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "education_years"::DOUBLE AS x, "hours_per_week"::DOUBLE AS y FROM census_records WHERE "education_years" IS NOT NULL AND "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week")))
UNION ALL
SELECT 'education_years' AS column_a, 'tax_bracket' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "education_years"::DOUBLE AS x, "tax_bracket"::DOUBLE AS y FROM census_records WHERE "education_years" IS NOT NULL AND "tax_bracket" IS NOT NULL))
UNION ALL
SELECT 'capital_gain' AS column_a, 'capital_loss' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "capital_gain"::DOUBLE AS x, "capital_loss"::DOUBLE AS y FROM census_records WHERE "capital_gain" IS NOT NULL AND "capital_loss" IS NOT NULL))
UNION ALL
SELECT 'capital_gain' AS column_a, 'hours_per_week' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "capital_gain"::DOUBLE AS x, "hours_per_week"::DOUBLE AS y FROM census_records WHERE "capital_gain" IS NOT NULL AND "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week")))
UNION ALL
SELECT 'capital_gain' AS column_a, 'tax_bracket' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "capital_gain"::DOUBLE AS x, "tax_bracket"::DOUBLE AS y FROM census_records WHERE "capital_gain" IS NOT NULL AND "tax_bracket" IS NOT NULL))
UNION ALL
SELECT 'capital_loss' AS column_a, 'hours_per_week' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "capital_loss"::DOUBLE AS x, "hours_per_week"::DOUBLE AS y FROM census_records WHERE "capital_loss" IS NOT NULL AND "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week")))
UNION ALL
SELECT 'capital_loss' AS column_a, 'tax_bracket' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "capital_loss"::DOUBLE AS x, "tax_bracket"::DOUBLE AS y FROM census_records WHERE "capital_loss" IS NOT NULL AND "tax_bracket" IS NOT NULL))
UNION ALL
SELECT 'hours_per_week' AS column_a, 'tax_bracket' AS column_b, CASE WHEN count(*) < 2 OR var_pop(ra) = 0 OR var_pop(rb) = 0 THEN NULL ELSE corr(ra, rb) END AS value
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT "hours_per_week"::DOUBLE AS x, "tax_bracket"::DOUBLE AS y FROM census_records WHERE "hours_per_week" IS NOT NULL AND NOT isnan("hours_per_week") AND "tax_bracket" IS NOT NULL))
