-- True missing values per census column (NaN counts as missing).
SELECT "column", n_missing, round_even(100.0 * n_missing / n, 2) AS pct_missing
FROM (
SELECT 'record_id' AS "column", 1 AS pos, count_if(("record_id" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'site_id' AS "column", 2 AS pos, count_if(("site_id" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'collected_at' AS "column", 3 AS pos, count_if(("collected_at" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'loaded_at' AS "column", 4 AS pos, count_if(("loaded_at" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'age' AS "column", 5 AS pos, count_if(("age" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'workclass' AS "column", 6 AS pos, count_if(("workclass" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'fnlwgt' AS "column", 7 AS pos, count_if(("fnlwgt" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'weight_copy' AS "column", 8 AS pos, count_if(("weight_copy" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'education' AS "column", 9 AS pos, count_if(("education" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'education_years' AS "column", 10 AS pos, count_if(("education_years" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'marital_status' AS "column", 11 AS pos, count_if(("marital_status" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'occupation' AS "column", 12 AS pos, count_if(("occupation" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'relationship' AS "column", 13 AS pos, count_if(("relationship" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'gender' AS "column", 14 AS pos, count_if(("gender" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'capital_gain' AS "column", 15 AS pos, count_if(("capital_gain" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'capital_loss' AS "column", 16 AS pos, count_if(("capital_loss" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'hours_per_week' AS "column", 17 AS pos, count_if(("hours_per_week" IS NULL OR isnan("hours_per_week")))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'native_country' AS "column", 18 AS pos, count_if(("native_country" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'zip_code' AS "column", 19 AS pos, count_if(("zip_code" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'survey_version' AS "column", 20 AS pos, count_if(("survey_version" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'tax_bracket' AS "column", 21 AS pos, count_if(("tax_bracket" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'remarks' AS "column", 22 AS pos, count_if(("remarks" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
UNION ALL
SELECT 'income' AS "column", 23 AS pos, count_if(("income" IS NULL))::BIGINT AS n_missing, count(*) AS n FROM census_records
) t
