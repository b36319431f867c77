-- Tukey fences from exact quartiles per numeric census column.
SELECT 'record_id' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("record_id"::DOUBLE) THEN NULL ELSE "record_id"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("record_id"::DOUBLE) THEN NULL ELSE "record_id"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("record_id"::DOUBLE) THEN NULL ELSE "record_id"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'site_id' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("site_id"::DOUBLE) THEN NULL ELSE "site_id"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("site_id"::DOUBLE) THEN NULL ELSE "site_id"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("site_id"::DOUBLE) THEN NULL ELSE "site_id"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'age' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("age"::DOUBLE) THEN NULL ELSE "age"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("age"::DOUBLE) THEN NULL ELSE "age"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("age"::DOUBLE) THEN NULL ELSE "age"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'fnlwgt' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("fnlwgt"::DOUBLE) THEN NULL ELSE "fnlwgt"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("fnlwgt"::DOUBLE) THEN NULL ELSE "fnlwgt"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("fnlwgt"::DOUBLE) THEN NULL ELSE "fnlwgt"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'weight_copy' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("weight_copy"::DOUBLE) THEN NULL ELSE "weight_copy"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("weight_copy"::DOUBLE) THEN NULL ELSE "weight_copy"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("weight_copy"::DOUBLE) THEN NULL ELSE "weight_copy"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'education_years' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("education_years"::DOUBLE) THEN NULL ELSE "education_years"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("education_years"::DOUBLE) THEN NULL ELSE "education_years"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("education_years"::DOUBLE) THEN NULL ELSE "education_years"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'capital_gain' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("capital_gain"::DOUBLE) THEN NULL ELSE "capital_gain"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("capital_gain"::DOUBLE) THEN NULL ELSE "capital_gain"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("capital_gain"::DOUBLE) THEN NULL ELSE "capital_gain"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'capital_loss' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("capital_loss"::DOUBLE) THEN NULL ELSE "capital_loss"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("capital_loss"::DOUBLE) THEN NULL ELSE "capital_loss"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("capital_loss"::DOUBLE) THEN NULL ELSE "capital_loss"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'hours_per_week' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("hours_per_week"::DOUBLE) THEN NULL ELSE "hours_per_week"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("hours_per_week"::DOUBLE) THEN NULL ELSE "hours_per_week"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("hours_per_week"::DOUBLE) THEN NULL ELSE "hours_per_week"::DOUBLE END AS v FROM census_records))
UNION ALL
SELECT 'tax_bracket' AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count_if(v < q1 - 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("tax_bracket"::DOUBLE) THEN NULL ELSE "tax_bracket"::DOUBLE END AS v FROM census_records))::BIGINT AS n_below,
       (SELECT count_if(v > q3 + 1.5 * (q3 - q1)) FROM (SELECT CASE WHEN isnan("tax_bracket"::DOUBLE) THEN NULL ELSE "tax_bracket"::DOUBLE END AS v FROM census_records))::BIGINT AS n_above
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CASE WHEN isnan("tax_bracket"::DOUBLE) THEN NULL ELSE "tax_bracket"::DOUBLE END AS v FROM census_records))
