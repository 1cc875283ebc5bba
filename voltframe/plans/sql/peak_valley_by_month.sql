-- needs: merged_daily_dataset
SELECT meter_id, month, avg(electricity_max - electricity_min) AS mean_range, CAST(count(*) AS BIGINT) AS n_days
FROM merged_daily_dataset
WHERE electricity_max IS NOT NULL AND electricity_min IS NOT NULL GROUP BY 1, 2
