-- Symbol-only cells of census string columns replaced by 'unknown'.
SELECT record_id, loaded_at, CASE WHEN "workclass" IS NOT NULL AND length("workclass") > 0 AND NOT regexp_matches("workclass", '[\p{L}\p{N}]') THEN 'unknown' ELSE "workclass" END AS "workclass", CASE WHEN "education" IS NOT NULL AND length("education") > 0 AND NOT regexp_matches("education", '[\p{L}\p{N}]') THEN 'unknown' ELSE "education" END AS "education", CASE WHEN "occupation" IS NOT NULL AND length("occupation") > 0 AND NOT regexp_matches("occupation", '[\p{L}\p{N}]') THEN 'unknown' ELSE "occupation" END AS "occupation", CASE WHEN "native_country" IS NOT NULL AND length("native_country") > 0 AND NOT regexp_matches("native_country", '[\p{L}\p{N}]') THEN 'unknown' ELSE "native_country" END AS "native_country" FROM census_records
