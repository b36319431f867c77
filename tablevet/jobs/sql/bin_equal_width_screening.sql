-- Five equal-width right-closed bins of age and bmi.
WITH r AS (SELECT min(age)::DOUBLE AS lo_age, max(age)::DOUBLE AS hi_age, min(CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) AS lo_bmi, max(CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) AS hi_bmi FROM screening_visits)
SELECT visit_id, (CASE WHEN "age" IS NULL THEN NULL WHEN hi_age = lo_age THEN 0 ELSE
  (CASE WHEN "age" > lo_age + 1 * (hi_age - lo_age) / 5 THEN 1 ELSE 0 END + CASE WHEN "age" > lo_age + 2 * (hi_age - lo_age) / 5 THEN 1 ELSE 0 END
 + CASE WHEN "age" > lo_age + 3 * (hi_age - lo_age) / 5 THEN 1 ELSE 0 END + CASE WHEN "age" > lo_age + 4 * (hi_age - lo_age) / 5 THEN 1 ELSE 0 END) END)::INTEGER AS age_bin, (CASE WHEN "bmi" IS NULL THEN NULL WHEN hi_bmi = lo_bmi THEN 0 ELSE
  (CASE WHEN "bmi" > lo_bmi + 1 * (hi_bmi - lo_bmi) / 5 THEN 1 ELSE 0 END + CASE WHEN "bmi" > lo_bmi + 2 * (hi_bmi - lo_bmi) / 5 THEN 1 ELSE 0 END
 + CASE WHEN "bmi" > lo_bmi + 3 * (hi_bmi - lo_bmi) / 5 THEN 1 ELSE 0 END + CASE WHEN "bmi" > lo_bmi + 4 * (hi_bmi - lo_bmi) / 5 THEN 1 ELSE 0 END) END)::INTEGER AS bmi_bin FROM screening_visits, r
