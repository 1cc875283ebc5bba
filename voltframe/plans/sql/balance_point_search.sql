-- needs: merged_daily_dataset
-- Degree-day least squares at bases 5.0 .. 24.5; best r2, lowest base among near-ties.
WITH d AS (
    SELECT meter_id, tavg AS t, electricity_total AS y FROM merged_daily_dataset
    WHERE tavg IS NOT NULL AND electricity_total IS NOT NULL
), ok AS (
    SELECT meter_id FROM d GROUP BY 1 HAVING count(*) >= 3 AND var_pop(y) > 0 AND var_pop(t) > 0
), x AS (
    SELECT d.meter_id, y, base, greatest(base - t, 0) AS u, greatest(t - base, 0) AS v
    FROM d JOIN ok ON d.meter_id = ok.meter_id, (SELECT 5.0 + 0.5 * i AS base FROM range(40) r(i))
), m AS (
    SELECT meter_id, base, count(*) AS n, avg(u) AS mu, avg(v) AS mv, avg(y) AS my,
           var_pop(u) AS suu, var_pop(v) AS svv, covar_pop(u, v) AS suv,
           covar_pop(u, y) AS suy, covar_pop(v, y) AS svy, var_pop(y) AS syy
    FROM x GROUP BY 1, 2
), f AS (
    SELECT *,
           CASE WHEN suu > 0 AND svv > 0 AND suu * svv - suv * suv > 0
                THEN (svv * suy - suv * svy) / (suu * svv - suv * suv)
                WHEN suu > 0 THEN suy / suu ELSE 0 END AS bu,
           CASE WHEN suu > 0 AND svv > 0 AND suu * svv - suv * suv > 0
                THEN (suu * svy - suv * suy) / (suu * svv - suv * suv)
                WHEN svv > 0 THEN svy / svv ELSE 0 END AS bv
    FROM m
), r AS (
    SELECT *, my - bu * mu - bv * mv AS a, (bu * suy + bv * svy) / syy AS r2 FROM f
), best AS (
    SELECT *, max(r2) OVER (PARTITION BY meter_id) AS top FROM r
), pick AS (
    SELECT *, min(base) OVER (PARTITION BY meter_id) AS first_base FROM best WHERE r2 >= top - 1e-12
)
SELECT meter_id, CAST(n AS BIGINT) AS n, base, a AS base_load, bu AS heating_slope, bv AS cooling_slope,
       CASE WHEN bu <> 0 THEN bv / bu END AS cooling_to_heating, r2
FROM pick WHERE base = first_base
