-- Count of +/- infinity per floating-point census column.
SELECT 'hours_per_week' AS "column", count_if(isinf("hours_per_week"))::BIGINT AS n_infinite FROM census_records
