-- Correlation ratio between every categorical and numeric census feature.
SELECT 'site_id' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'site_id' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'site_id' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'site_id' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'site_id' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'site_id' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'site_id' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'site_id' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "site_id"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "site_id" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'workclass' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "workclass"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "workclass" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'education' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "education"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "education" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'marital_status' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "marital_status"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "marital_status" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'occupation' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "occupation"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "occupation" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'relationship' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "relationship"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "relationship" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'gender' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "gender"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "gender" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'native_country' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "native_country"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "native_country" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'zip_code' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "zip_code"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "zip_code" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'age' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "age"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "age"::DOUBLE IS NOT NULL AND NOT isnan("age"::DOUBLE) AND NOT isinf("age"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'fnlwgt' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "fnlwgt"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "fnlwgt"::DOUBLE IS NOT NULL AND NOT isnan("fnlwgt"::DOUBLE) AND NOT isinf("fnlwgt"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'weight_copy' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "weight_copy"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "weight_copy"::DOUBLE IS NOT NULL AND NOT isnan("weight_copy"::DOUBLE) AND NOT isinf("weight_copy"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'education_years' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "education_years"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "education_years"::DOUBLE IS NOT NULL AND NOT isnan("education_years"::DOUBLE) AND NOT isinf("education_years"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'capital_gain' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "capital_gain"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "capital_gain"::DOUBLE IS NOT NULL AND NOT isnan("capital_gain"::DOUBLE) AND NOT isinf("capital_gain"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'capital_loss' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "capital_loss"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "capital_loss"::DOUBLE IS NOT NULL AND NOT isnan("capital_loss"::DOUBLE) AND NOT isinf("capital_loss"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'hours_per_week' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "hours_per_week"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "hours_per_week"::DOUBLE IS NOT NULL AND NOT isnan("hours_per_week"::DOUBLE) AND NOT isinf("hours_per_week"::DOUBLE)))
UNION ALL
SELECT 'survey_version' AS categorical, 'tax_bracket' AS numeric, CASE WHEN sum((v - mu) * (v - mu)) > 0 THEN sqrt(sum((gm - mu) * (gm - mu)) / sum((v - mu) * (v - mu))) END AS value
FROM (SELECT v, avg(v) OVER (PARTITION BY g) AS gm, avg(v) OVER () AS mu
      FROM (SELECT "survey_version"::VARCHAR AS g, "tax_bracket"::DOUBLE AS v FROM census_records WHERE "survey_version" IS NOT NULL AND "tax_bracket"::DOUBLE IS NOT NULL AND NOT isnan("tax_bracket"::DOUBLE) AND NOT isinf("tax_bracket"::DOUBLE)))
