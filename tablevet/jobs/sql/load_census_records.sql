-- census_records with NaN turned into null.
SELECT record_id, site_id, loaded_at, age, CASE WHEN isnan(hours_per_week) THEN NULL ELSE hours_per_week END AS hours_per_week, income FROM census_records
