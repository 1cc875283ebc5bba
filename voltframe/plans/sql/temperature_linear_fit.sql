-- needs: merged_daily_dataset
SELECT meter_id, CAST(count(*) AS BIGINT) AS n, regr_intercept(electricity_total, tavg) AS intercept,
       regr_slope(electricity_total, tavg) AS slope, regr_r2(electricity_total, tavg) AS r2
FROM merged_daily_dataset
WHERE electricity_total IS NOT NULL AND tavg IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2 AND var_pop(tavg) > 0
