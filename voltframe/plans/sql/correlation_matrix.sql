-- needs: merged_daily_dataset
-- Pearson correlation on pairwise-complete rows; null when constant or fewer than two rows.
WITH numbers AS (
    SELECT meter_id, date, CAST(COLUMNS(* EXCLUDE (meter_id, date)) AS DOUBLE)
    FROM (SELECT meter_id, date, electricity_total, tavg, tmax, tmin, prcp, wspd, pres, rhum, tsun, is_weekend, is_holiday,
                 month, dayofweek FROM merged_daily_dataset)
), long AS (
    SELECT * FROM numbers UNPIVOT INCLUDE NULLS (v FOR name IN (
        electricity_total, tavg, tmax, tmin, prcp, wspd, pres, rhum, tsun, is_weekend, is_holiday, month, dayofweek))
), pairs AS (
    SELECT x.meter_id, x.name AS a, y.name AS b, CASE WHEN y.v IS NOT NULL THEN x.v END AS v,
           CASE WHEN x.v IS NOT NULL THEN y.v END AS w
    FROM long AS x JOIN long AS y USING (meter_id, date)
)
SELECT meter_id, a, b, count(v) AS n,
       CASE WHEN count(v) >= 2 AND var_pop(v) > 0 AND var_pop(w) > 0
            THEN CASE WHEN a = b THEN 1.0 ELSE covar_pop(v, w) / sqrt(var_pop(v) * var_pop(w)) END END AS r
FROM pairs GROUP BY meter_id, a, b
