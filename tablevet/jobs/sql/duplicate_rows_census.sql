-- Groups of equal census rows ignoring record_id and loaded_at (nulls equal).
SELECT min(record_id) AS first_record_id, count(*)::BIGINT AS n_rows, (count(*) - 1)::BIGINT AS n_duplicates,
       income, collected_at
FROM (SELECT record_id, "site_id" AS "site_id", "collected_at" AS "collected_at", "age" AS "age", "workclass" AS "workclass", "fnlwgt" AS "fnlwgt", "weight_copy" AS "weight_copy", "education" AS "education", "education_years" AS "education_years", "marital_status" AS "marital_status", "occupation" AS "occupation", "relationship" AS "relationship", "gender" AS "gender", "capital_gain" AS "capital_gain", "capital_loss" AS "capital_loss", CASE WHEN isnan("hours_per_week") THEN NULL ELSE "hours_per_week" END AS "hours_per_week", "native_country" AS "native_country", "zip_code" AS "zip_code", "survey_version" AS "survey_version", "tax_bracket" AS "tax_bracket", "remarks" AS "remarks", "income" AS "income" FROM census_records) r
GROUP BY "site_id", "collected_at", "age", "workclass", "fnlwgt", "weight_copy", "education", "education_years", "marital_status", "occupation", "relationship", "gender", "capital_gain", "capital_loss", "hours_per_week", "native_country", "zip_code", "survey_version", "tax_bracket", "remarks", "income"
HAVING count(*) > 1
