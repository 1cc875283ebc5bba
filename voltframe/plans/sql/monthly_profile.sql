-- needs: merged_daily_dataset
SELECT meter_id, year, month, avg(electricity_total) AS mean_load,
       CAST(count(electricity_total) AS BIGINT) AS n_days
FROM merged_daily_dataset WHERE electricity_total IS NOT NULL GROUP BY 1, 2, 3
