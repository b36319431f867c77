-- Nulls of chosen screening columns filled by mean, median and most frequent value.
WITH s AS (SELECT avg(glucose) AS g, median(insulin::DOUBLE) AS i,
                  (SELECT b FROM (SELECT CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS b FROM screening_visits) WHERE b IS NOT NULL GROUP BY b ORDER BY count(*) DESC, b LIMIT 1) AS m
           FROM screening_visits)
SELECT visit_id, coalesce(glucose::DOUBLE, g) AS glucose, coalesce(insulin::DOUBLE, i) AS insulin,
       coalesce(CASE WHEN isnan(bmi) THEN NULL ELSE bmi END, m) AS bmi, skin_thickness, outcome FROM screening_visits, s
