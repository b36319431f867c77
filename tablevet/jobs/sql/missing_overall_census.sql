-- Share of missing cells over the whole census table.
SELECT (count(*) * 23)::BIGINT AS n_cells, (count_if(("record_id" IS NULL)) + count_if(("site_id" IS NULL)) + count_if(("collected_at" IS NULL)) + count_if(("loaded_at" IS NULL)) + count_if(("age" IS NULL)) + count_if(("workclass" IS NULL)) + count_if(("fnlwgt" IS NULL)) + count_if(("weight_copy" IS NULL)) + count_if(("education" IS NULL)) + count_if(("education_years" IS NULL)) + count_if(("marital_status" IS NULL)) + count_if(("occupation" IS NULL)) + count_if(("relationship" IS NULL)) + count_if(("gender" IS NULL)) + count_if(("capital_gain" IS NULL)) + count_if(("capital_loss" IS NULL)) + count_if(("hours_per_week" IS NULL OR isnan("hours_per_week"))) + count_if(("native_country" IS NULL)) + count_if(("zip_code" IS NULL)) + count_if(("survey_version" IS NULL)) + count_if(("tax_bracket" IS NULL)) + count_if(("remarks" IS NULL)) + count_if(("income" IS NULL)))::BIGINT AS n_missing,
       round_even(100.0 * (count_if(("record_id" IS NULL)) + count_if(("site_id" IS NULL)) + count_if(("collected_at" IS NULL)) + count_if(("loaded_at" IS NULL)) + count_if(("age" IS NULL)) + count_if(("workclass" IS NULL)) + count_if(("fnlwgt" IS NULL)) + count_if(("weight_copy" IS NULL)) + count_if(("education" IS NULL)) + count_if(("education_years" IS NULL)) + count_if(("marital_status" IS NULL)) + count_if(("occupation" IS NULL)) + count_if(("relationship" IS NULL)) + count_if(("gender" IS NULL)) + count_if(("capital_gain" IS NULL)) + count_if(("capital_loss" IS NULL)) + count_if(("hours_per_week" IS NULL OR isnan("hours_per_week"))) + count_if(("native_country" IS NULL)) + count_if(("zip_code" IS NULL)) + count_if(("survey_version" IS NULL)) + count_if(("tax_bracket" IS NULL)) + count_if(("remarks" IS NULL)) + count_if(("income" IS NULL))) / (count(*) * 23), 2) AS pct_missing
FROM census_records
