-- Income counts for every combination of observed gender, age bin and income value.
WITH r AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM census_records),
b AS (
  SELECT gender, income,
         CASE WHEN hi = lo THEN '(' || printf('%.3f', lo) || ', ' || printf('%.3f', hi) || ']'
              ELSE '(' || printf('%.3f', lo + k * (hi - lo) / 5) || ', '
                       || printf('%.3f', CASE WHEN k = 4 THEN hi ELSE lo + (k + 1) * (hi - lo) / 5 END) || ']' END AS age_band
  FROM (SELECT c.*, lo, hi,
               (CASE WHEN age > lo + 1 * (hi - lo) / 5 THEN 1 ELSE 0 END + CASE WHEN age > lo + 2 * (hi - lo) / 5 THEN 1 ELSE 0 END
              + CASE WHEN age > lo + 3 * (hi - lo) / 5 THEN 1 ELSE 0 END + CASE WHEN age > lo + 4 * (hi - lo) / 5 THEN 1 ELSE 0 END) AS k
        FROM census_records c, r)
  WHERE gender IS NOT NULL AND age IS NOT NULL AND income IS NOT NULL),
g AS (SELECT DISTINCT gender FROM b), a AS (SELECT DISTINCT age_band FROM b), y AS (SELECT DISTINCT income FROM b),
counts AS (SELECT gender, age_band, income, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT g.gender, a.age_band, y.income, coalesce(counts.n, 0)::BIGINT AS n
         FROM g, a, y LEFT JOIN counts ON counts.gender = g.gender AND counts.age_band = a.age_band AND counts.income = y.income)
SELECT gender || ', ' || age_band AS subgroup, income AS label, n,
       (sum(n) OVER (PARTITION BY gender, age_band))::BIGINT AS subgroup_total
FROM grid
