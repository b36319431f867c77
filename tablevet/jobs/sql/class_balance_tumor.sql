-- Class shares of the tumor target with the imbalance ratio and flags.
WITH c AS (SELECT class AS label, count(*)::BIGINT AS n FROM tumor_cases WHERE class IS NOT NULL GROUP BY 1),
s AS (SELECT sum(n) AS t, min(n) AS mn, max(n) AS mx FROM c)
SELECT label, n, n / t AS share, round_even(mn / mx, 4) AS ratio, mn / mx <= 0.01 AS is_severe,
       round_even(100.0 * mn / mx, 0) <= 10 AS is_warning,
       (SELECT bool_or(n / t < 0.1 OR n / t > 0.9) FROM c, s) AS is_skewed
FROM c, s
