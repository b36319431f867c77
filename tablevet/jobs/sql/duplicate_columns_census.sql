-- Pairs of same-typed census columns equal in every row (nulls equal).
SELECT 'record_id' AS "column", 'site_id' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "site_id") OR count(*) = 0
UNION ALL
SELECT 'record_id' AS "column", 'age' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "age") OR count(*) = 0
UNION ALL
SELECT 'record_id' AS "column", 'fnlwgt' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "fnlwgt") OR count(*) = 0
UNION ALL
SELECT 'record_id' AS "column", 'weight_copy' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "weight_copy") OR count(*) = 0
UNION ALL
SELECT 'record_id' AS "column", 'education_years' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "education_years") OR count(*) = 0
UNION ALL
SELECT 'record_id' AS "column", 'capital_gain' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "capital_gain") OR count(*) = 0
UNION ALL
SELECT 'record_id' AS "column", 'capital_loss' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "capital_loss") OR count(*) = 0
UNION ALL
SELECT 'record_id' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("record_id" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'site_id' AS "column", 'age' AS duplicate_column FROM census_records HAVING bool_and("site_id" IS NOT DISTINCT FROM "age") OR count(*) = 0
UNION ALL
SELECT 'site_id' AS "column", 'fnlwgt' AS duplicate_column FROM census_records HAVING bool_and("site_id" IS NOT DISTINCT FROM "fnlwgt") OR count(*) = 0
UNION ALL
SELECT 'site_id' AS "column", 'weight_copy' AS duplicate_column FROM census_records HAVING bool_and("site_id" IS NOT DISTINCT FROM "weight_copy") OR count(*) = 0
UNION ALL
SELECT 'site_id' AS "column", 'education_years' AS duplicate_column FROM census_records HAVING bool_and("site_id" IS NOT DISTINCT FROM "education_years") OR count(*) = 0
UNION ALL
SELECT 'site_id' AS "column", 'capital_gain' AS duplicate_column FROM census_records HAVING bool_and("site_id" IS NOT DISTINCT FROM "capital_gain") OR count(*) = 0
UNION ALL
SELECT 'site_id' AS "column", 'capital_loss' AS duplicate_column FROM census_records HAVING bool_and("site_id" IS NOT DISTINCT FROM "capital_loss") OR count(*) = 0
UNION ALL
SELECT 'site_id' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("site_id" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'collected_at' AS "column", 'loaded_at' AS duplicate_column FROM census_records HAVING bool_and("collected_at" IS NOT DISTINCT FROM "loaded_at") OR count(*) = 0
UNION ALL
SELECT 'age' AS "column", 'fnlwgt' AS duplicate_column FROM census_records HAVING bool_and("age" IS NOT DISTINCT FROM "fnlwgt") OR count(*) = 0
UNION ALL
SELECT 'age' AS "column", 'weight_copy' AS duplicate_column FROM census_records HAVING bool_and("age" IS NOT DISTINCT FROM "weight_copy") OR count(*) = 0
UNION ALL
SELECT 'age' AS "column", 'education_years' AS duplicate_column FROM census_records HAVING bool_and("age" IS NOT DISTINCT FROM "education_years") OR count(*) = 0
UNION ALL
SELECT 'age' AS "column", 'capital_gain' AS duplicate_column FROM census_records HAVING bool_and("age" IS NOT DISTINCT FROM "capital_gain") OR count(*) = 0
UNION ALL
SELECT 'age' AS "column", 'capital_loss' AS duplicate_column FROM census_records HAVING bool_and("age" IS NOT DISTINCT FROM "capital_loss") OR count(*) = 0
UNION ALL
SELECT 'age' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("age" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'education' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "education") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'marital_status' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "marital_status") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'occupation' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "occupation") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'relationship' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "relationship") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'gender' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "gender") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'native_country' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "native_country") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'zip_code' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "zip_code") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'workclass' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("workclass" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'fnlwgt' AS "column", 'weight_copy' AS duplicate_column FROM census_records HAVING bool_and("fnlwgt" IS NOT DISTINCT FROM "weight_copy") OR count(*) = 0
UNION ALL
SELECT 'fnlwgt' AS "column", 'education_years' AS duplicate_column FROM census_records HAVING bool_and("fnlwgt" IS NOT DISTINCT FROM "education_years") OR count(*) = 0
UNION ALL
SELECT 'fnlwgt' AS "column", 'capital_gain' AS duplicate_column FROM census_records HAVING bool_and("fnlwgt" IS NOT DISTINCT FROM "capital_gain") OR count(*) = 0
UNION ALL
SELECT 'fnlwgt' AS "column", 'capital_loss' AS duplicate_column FROM census_records HAVING bool_and("fnlwgt" IS NOT DISTINCT FROM "capital_loss") OR count(*) = 0
UNION ALL
SELECT 'fnlwgt' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("fnlwgt" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'weight_copy' AS "column", 'education_years' AS duplicate_column FROM census_records HAVING bool_and("weight_copy" IS NOT DISTINCT FROM "education_years") OR count(*) = 0
UNION ALL
SELECT 'weight_copy' AS "column", 'capital_gain' AS duplicate_column FROM census_records HAVING bool_and("weight_copy" IS NOT DISTINCT FROM "capital_gain") OR count(*) = 0
UNION ALL
SELECT 'weight_copy' AS "column", 'capital_loss' AS duplicate_column FROM census_records HAVING bool_and("weight_copy" IS NOT DISTINCT FROM "capital_loss") OR count(*) = 0
UNION ALL
SELECT 'weight_copy' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("weight_copy" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'marital_status' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "marital_status") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'occupation' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "occupation") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'relationship' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "relationship") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'gender' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "gender") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'native_country' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "native_country") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'zip_code' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "zip_code") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'education' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("education" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'education_years' AS "column", 'capital_gain' AS duplicate_column FROM census_records HAVING bool_and("education_years" IS NOT DISTINCT FROM "capital_gain") OR count(*) = 0
UNION ALL
SELECT 'education_years' AS "column", 'capital_loss' AS duplicate_column FROM census_records HAVING bool_and("education_years" IS NOT DISTINCT FROM "capital_loss") OR count(*) = 0
UNION ALL
SELECT 'education_years' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("education_years" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'occupation' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "occupation") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'relationship' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "relationship") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'gender' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "gender") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'native_country' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "native_country") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'zip_code' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "zip_code") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'marital_status' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("marital_status" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'occupation' AS "column", 'relationship' AS duplicate_column FROM census_records HAVING bool_and("occupation" IS NOT DISTINCT FROM "relationship") OR count(*) = 0
UNION ALL
SELECT 'occupation' AS "column", 'gender' AS duplicate_column FROM census_records HAVING bool_and("occupation" IS NOT DISTINCT FROM "gender") OR count(*) = 0
UNION ALL
SELECT 'occupation' AS "column", 'native_country' AS duplicate_column FROM census_records HAVING bool_and("occupation" IS NOT DISTINCT FROM "native_country") OR count(*) = 0
UNION ALL
SELECT 'occupation' AS "column", 'zip_code' AS duplicate_column FROM census_records HAVING bool_and("occupation" IS NOT DISTINCT FROM "zip_code") OR count(*) = 0
UNION ALL
SELECT 'occupation' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("occupation" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'occupation' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("occupation" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'occupation' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("occupation" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'relationship' AS "column", 'gender' AS duplicate_column FROM census_records HAVING bool_and("relationship" IS NOT DISTINCT FROM "gender") OR count(*) = 0
UNION ALL
SELECT 'relationship' AS "column", 'native_country' AS duplicate_column FROM census_records HAVING bool_and("relationship" IS NOT DISTINCT FROM "native_country") OR count(*) = 0
UNION ALL
SELECT 'relationship' AS "column", 'zip_code' AS duplicate_column FROM census_records HAVING bool_and("relationship" IS NOT DISTINCT FROM "zip_code") OR count(*) = 0
UNION ALL
SELECT 'relationship' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("relationship" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'relationship' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("relationship" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'relationship' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("relationship" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'gender' AS "column", 'native_country' AS duplicate_column FROM census_records HAVING bool_and("gender" IS NOT DISTINCT FROM "native_country") OR count(*) = 0
UNION ALL
SELECT 'gender' AS "column", 'zip_code' AS duplicate_column FROM census_records HAVING bool_and("gender" IS NOT DISTINCT FROM "zip_code") OR count(*) = 0
UNION ALL
SELECT 'gender' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("gender" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'gender' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("gender" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'gender' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("gender" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'capital_gain' AS "column", 'capital_loss' AS duplicate_column FROM census_records HAVING bool_and("capital_gain" IS NOT DISTINCT FROM "capital_loss") OR count(*) = 0
UNION ALL
SELECT 'capital_gain' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("capital_gain" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'capital_loss' AS "column", 'tax_bracket' AS duplicate_column FROM census_records HAVING bool_and("capital_loss" IS NOT DISTINCT FROM "tax_bracket") OR count(*) = 0
UNION ALL
SELECT 'native_country' AS "column", 'zip_code' AS duplicate_column FROM census_records HAVING bool_and("native_country" IS NOT DISTINCT FROM "zip_code") OR count(*) = 0
UNION ALL
SELECT 'native_country' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("native_country" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'native_country' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("native_country" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'native_country' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("native_country" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'zip_code' AS "column", 'survey_version' AS duplicate_column FROM census_records HAVING bool_and("zip_code" IS NOT DISTINCT FROM "survey_version") OR count(*) = 0
UNION ALL
SELECT 'zip_code' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("zip_code" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'zip_code' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("zip_code" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'survey_version' AS "column", 'remarks' AS duplicate_column FROM census_records HAVING bool_and("survey_version" IS NOT DISTINCT FROM "remarks") OR count(*) = 0
UNION ALL
SELECT 'survey_version' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("survey_version" IS NOT DISTINCT FROM "income") OR count(*) = 0
UNION ALL
SELECT 'remarks' AS "column", 'income' AS duplicate_column FROM census_records HAVING bool_and("remarks" IS NOT DISTINCT FROM "income") OR count(*) = 0
