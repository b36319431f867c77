-- Quality figures per collecting site of census_records.
SELECT site_id, count(*)::BIGINT AS n_rows, sum(CASE WHEN ("age" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("workclass" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("fnlwgt" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("weight_copy" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("education" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("education_years" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("marital_status" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("occupation" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("relationship" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("gender" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("capital_gain" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("capital_loss" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("hours_per_week" IS NULL OR isnan("hours_per_week")) THEN 1 ELSE 0 END + CASE WHEN ("native_country" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("zip_code" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("survey_version" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("tax_bracket" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("remarks" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("income" IS NULL) THEN 1 ELSE 0 END)::BIGINT AS n_missing_cells,
       round_even(100.0 * sum(CASE WHEN ("age" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("workclass" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("fnlwgt" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("weight_copy" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("education" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("education_years" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("marital_status" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("occupation" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("relationship" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("gender" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("capital_gain" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("capital_loss" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("hours_per_week" IS NULL OR isnan("hours_per_week")) THEN 1 ELSE 0 END + CASE WHEN ("native_country" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("zip_code" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("survey_version" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("tax_bracket" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("remarks" IS NULL) THEN 1 ELSE 0 END + CASE WHEN ("income" IS NULL) THEN 1 ELSE 0 END) / (19 * count(*)), 2) AS pct_missing,
       (count(*) - count(DISTINCT record_id))::BIGINT AS n_replayed,
       count_if(loaded_at - collected_at > INTERVAL 3 DAY)::BIGINT AS n_late,
       count(*) / (SELECT count(*) FROM census_records) AS share_of_rows
FROM census_records GROUP BY site_id
