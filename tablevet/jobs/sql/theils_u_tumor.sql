-- Symmetric uncertainty between every pair of categorical tumor features.
SELECT 'age_group' AS column_a, 'sex' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "sex" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "sex" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "sex" IS NOT NULL GROUP BY "age_group", "sex"))
UNION ALL
SELECT 'age_group' AS column_a, 'histologic_type' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "histologic_type" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "histologic_type" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "histologic_type" IS NOT NULL GROUP BY "age_group", "histologic_type"))
UNION ALL
SELECT 'age_group' AS column_a, 'degree_of_diffe' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "age_group", "degree_of_diffe"))
UNION ALL
SELECT 'age_group' AS column_a, 'bone' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "age_group", "bone"))
UNION ALL
SELECT 'age_group' AS column_a, 'bone_marrow' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "age_group", "bone_marrow"))
UNION ALL
SELECT 'age_group' AS column_a, 'lung' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "age_group", "lung"))
UNION ALL
SELECT 'age_group' AS column_a, 'pleura' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "age_group", "pleura"))
UNION ALL
SELECT 'age_group' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "age_group", "peritoneum"))
UNION ALL
SELECT 'age_group' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "age_group", "liver"))
UNION ALL
SELECT 'age_group' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "age_group", "brain"))
UNION ALL
SELECT 'age_group' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "age_group", "skin"))
UNION ALL
SELECT 'age_group' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "age_group", "neck"))
UNION ALL
SELECT 'age_group' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "age_group", "supraclavicular"))
UNION ALL
SELECT 'age_group' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "age_group", "axillar"))
UNION ALL
SELECT 'age_group' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "age_group", "mediastinum"))
UNION ALL
SELECT 'age_group' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "age_group")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "age_group" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "age_group", "abdominal"))
UNION ALL
SELECT 'sex' AS column_a, 'histologic_type' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "histologic_type" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "histologic_type" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "histologic_type" IS NOT NULL GROUP BY "sex", "histologic_type"))
UNION ALL
SELECT 'sex' AS column_a, 'degree_of_diffe' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "sex", "degree_of_diffe"))
UNION ALL
SELECT 'sex' AS column_a, 'bone' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "sex", "bone"))
UNION ALL
SELECT 'sex' AS column_a, 'bone_marrow' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "sex", "bone_marrow"))
UNION ALL
SELECT 'sex' AS column_a, 'lung' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "sex", "lung"))
UNION ALL
SELECT 'sex' AS column_a, 'pleura' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "sex", "pleura"))
UNION ALL
SELECT 'sex' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "sex", "peritoneum"))
UNION ALL
SELECT 'sex' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "sex", "liver"))
UNION ALL
SELECT 'sex' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "sex", "brain"))
UNION ALL
SELECT 'sex' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "sex", "skin"))
UNION ALL
SELECT 'sex' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "sex", "neck"))
UNION ALL
SELECT 'sex' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "sex", "supraclavicular"))
UNION ALL
SELECT 'sex' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "sex", "axillar"))
UNION ALL
SELECT 'sex' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "sex", "mediastinum"))
UNION ALL
SELECT 'sex' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "sex")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "sex" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "sex", "abdominal"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'degree_of_diffe' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "degree_of_diffe" IS NOT NULL GROUP BY "histologic_type", "degree_of_diffe"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'bone' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "histologic_type", "bone"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'bone_marrow' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "histologic_type", "bone_marrow"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'lung' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "histologic_type", "lung"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'pleura' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "histologic_type", "pleura"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "histologic_type", "peritoneum"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "histologic_type", "liver"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "histologic_type", "brain"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "histologic_type", "skin"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "histologic_type", "neck"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "histologic_type", "supraclavicular"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "histologic_type", "axillar"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "histologic_type", "mediastinum"))
UNION ALL
SELECT 'histologic_type' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "histologic_type")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "histologic_type" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "histologic_type", "abdominal"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'bone' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "bone" IS NOT NULL GROUP BY "degree_of_diffe", "bone"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'bone_marrow' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "degree_of_diffe", "bone_marrow"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'lung' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "degree_of_diffe", "lung"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'pleura' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "degree_of_diffe", "pleura"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "degree_of_diffe", "peritoneum"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "degree_of_diffe", "liver"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "degree_of_diffe", "brain"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "degree_of_diffe", "skin"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "degree_of_diffe", "neck"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "degree_of_diffe", "supraclavicular"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "degree_of_diffe", "axillar"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "degree_of_diffe", "mediastinum"))
UNION ALL
SELECT 'degree_of_diffe' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "degree_of_diffe")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "degree_of_diffe" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "degree_of_diffe", "abdominal"))
UNION ALL
SELECT 'bone' AS column_a, 'bone_marrow' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "bone_marrow" IS NOT NULL GROUP BY "bone", "bone_marrow"))
UNION ALL
SELECT 'bone' AS column_a, 'lung' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "bone", "lung"))
UNION ALL
SELECT 'bone' AS column_a, 'pleura' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "bone", "pleura"))
UNION ALL
SELECT 'bone' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "bone", "peritoneum"))
UNION ALL
SELECT 'bone' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "bone", "liver"))
UNION ALL
SELECT 'bone' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "bone", "brain"))
UNION ALL
SELECT 'bone' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "bone", "skin"))
UNION ALL
SELECT 'bone' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "bone", "neck"))
UNION ALL
SELECT 'bone' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "bone", "supraclavicular"))
UNION ALL
SELECT 'bone' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "bone", "axillar"))
UNION ALL
SELECT 'bone' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "bone", "mediastinum"))
UNION ALL
SELECT 'bone' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "bone")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "bone", "abdominal"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'lung' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "lung" IS NOT NULL GROUP BY "bone_marrow", "lung"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'pleura' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "bone_marrow", "pleura"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "bone_marrow", "peritoneum"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "bone_marrow", "liver"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "bone_marrow", "brain"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "bone_marrow", "skin"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "bone_marrow", "neck"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "bone_marrow", "supraclavicular"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "bone_marrow", "axillar"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "bone_marrow", "mediastinum"))
UNION ALL
SELECT 'bone_marrow' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "bone_marrow")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "bone_marrow" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "bone_marrow", "abdominal"))
UNION ALL
SELECT 'lung' AS column_a, 'pleura' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "pleura" IS NOT NULL GROUP BY "lung", "pleura"))
UNION ALL
SELECT 'lung' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "lung", "peritoneum"))
UNION ALL
SELECT 'lung' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "lung", "liver"))
UNION ALL
SELECT 'lung' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "lung", "brain"))
UNION ALL
SELECT 'lung' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "lung", "skin"))
UNION ALL
SELECT 'lung' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "lung", "neck"))
UNION ALL
SELECT 'lung' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "lung", "supraclavicular"))
UNION ALL
SELECT 'lung' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "lung", "axillar"))
UNION ALL
SELECT 'lung' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "lung", "mediastinum"))
UNION ALL
SELECT 'lung' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "lung")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "lung" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "lung", "abdominal"))
UNION ALL
SELECT 'pleura' AS column_a, 'peritoneum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "peritoneum" IS NOT NULL GROUP BY "pleura", "peritoneum"))
UNION ALL
SELECT 'pleura' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "pleura", "liver"))
UNION ALL
SELECT 'pleura' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "pleura", "brain"))
UNION ALL
SELECT 'pleura' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "pleura", "skin"))
UNION ALL
SELECT 'pleura' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "pleura", "neck"))
UNION ALL
SELECT 'pleura' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "pleura", "supraclavicular"))
UNION ALL
SELECT 'pleura' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "pleura", "axillar"))
UNION ALL
SELECT 'pleura' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "pleura", "mediastinum"))
UNION ALL
SELECT 'pleura' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "pleura")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "pleura" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "pleura", "abdominal"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'liver' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "liver" IS NOT NULL GROUP BY "peritoneum", "liver"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "peritoneum", "brain"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "peritoneum", "skin"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "peritoneum", "neck"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "peritoneum", "supraclavicular"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "peritoneum", "axillar"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "peritoneum", "mediastinum"))
UNION ALL
SELECT 'peritoneum' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "peritoneum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "peritoneum" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "peritoneum", "abdominal"))
UNION ALL
SELECT 'liver' AS column_a, 'brain' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "brain" IS NOT NULL GROUP BY "liver", "brain"))
UNION ALL
SELECT 'liver' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "liver", "skin"))
UNION ALL
SELECT 'liver' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "liver", "neck"))
UNION ALL
SELECT 'liver' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "liver", "supraclavicular"))
UNION ALL
SELECT 'liver' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "liver", "axillar"))
UNION ALL
SELECT 'liver' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "liver", "mediastinum"))
UNION ALL
SELECT 'liver' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "liver")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "liver" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "liver", "abdominal"))
UNION ALL
SELECT 'brain' AS column_a, 'skin' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "skin" IS NOT NULL GROUP BY "brain", "skin"))
UNION ALL
SELECT 'brain' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "brain", "neck"))
UNION ALL
SELECT 'brain' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "brain", "supraclavicular"))
UNION ALL
SELECT 'brain' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "brain", "axillar"))
UNION ALL
SELECT 'brain' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "brain", "mediastinum"))
UNION ALL
SELECT 'brain' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "brain")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "brain" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "brain", "abdominal"))
UNION ALL
SELECT 'skin' AS column_a, 'neck' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "neck" IS NOT NULL GROUP BY "skin", "neck"))
UNION ALL
SELECT 'skin' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "skin", "supraclavicular"))
UNION ALL
SELECT 'skin' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "skin", "axillar"))
UNION ALL
SELECT 'skin' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "skin", "mediastinum"))
UNION ALL
SELECT 'skin' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "skin")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "skin" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "skin", "abdominal"))
UNION ALL
SELECT 'neck' AS column_a, 'supraclavicular' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "supraclavicular" IS NOT NULL GROUP BY "neck", "supraclavicular"))
UNION ALL
SELECT 'neck' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "neck", "axillar"))
UNION ALL
SELECT 'neck' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "neck", "mediastinum"))
UNION ALL
SELECT 'neck' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "neck")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "neck" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "neck", "abdominal"))
UNION ALL
SELECT 'supraclavicular' AS column_a, 'axillar' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "axillar" IS NOT NULL GROUP BY "supraclavicular", "axillar"))
UNION ALL
SELECT 'supraclavicular' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "supraclavicular", "mediastinum"))
UNION ALL
SELECT 'supraclavicular' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "supraclavicular")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "supraclavicular" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "supraclavicular", "abdominal"))
UNION ALL
SELECT 'axillar' AS column_a, 'mediastinum' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "axillar" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "axillar" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "axillar" IS NOT NULL AND "mediastinum" IS NOT NULL GROUP BY "axillar", "mediastinum"))
UNION ALL
SELECT 'axillar' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "axillar" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "axillar")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "axillar" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "axillar" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "axillar", "abdominal"))
UNION ALL
SELECT 'mediastinum' AS column_a, 'abdominal' AS column_b, CASE WHEN ha + hb > 0 THEN 2 * (ha + hb - hab) / (ha + hb) END AS value FROM
 (SELECT -sum(p * ln(p)) AS ha FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "mediastinum" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "mediastinum")),
 (SELECT -sum(p * ln(p)) AS hb FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "mediastinum" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "abdominal")),
 (SELECT -sum(p * ln(p)) AS hab FROM (SELECT count(*) / sum(count(*)) OVER () AS p FROM tumor_cases WHERE "mediastinum" IS NOT NULL AND "abdominal" IS NOT NULL GROUP BY "mediastinum", "abdominal"))
