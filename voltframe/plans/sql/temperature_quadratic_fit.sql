-- needs: merged_daily_dataset
-- Least-squares parabola via the normal equations on centred moments.
WITH d AS (
    SELECT meter_id, tavg AS t, tavg * tavg AS t2, electricity_total AS y
    FROM merged_daily_dataset WHERE electricity_total IS NOT NULL AND tavg IS NOT NULL
), m AS (
    SELECT meter_id, count(*) AS n, count(DISTINCT t) AS k, avg(t) AS mt, avg(t2) AS mt2, avg(y) AS my,
           var_pop(t) AS suu, var_pop(t2) AS svv, covar_pop(t, t2) AS suv,
           covar_pop(t, y) AS suy, covar_pop(t2, y) AS svy, var_pop(y) AS syy
    FROM d GROUP BY 1
), c AS (
    SELECT *, (svv * suy - suv * svy) / (suu * svv - suv * suv) AS b,
              (suu * svy - suv * suy) / (suu * svv - suv * suv) AS c2
    FROM m WHERE k >= 3
)
SELECT meter_id, CAST(n AS BIGINT) AS n, my - b * mt - c2 * mt2 AS a, b, c2 AS c,
       CASE WHEN syy > 0 THEN (b * suy + c2 * svy) / syy END AS r2,
       CASE WHEN c2 <> 0 THEN -b / (2 * c2) END AS vertex
FROM c
