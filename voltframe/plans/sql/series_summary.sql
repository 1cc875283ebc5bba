-- needs: merged_daily_dataset
SELECT meter_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS n_days,
       avg(electricity_total) AS mean_load, quantile_cont(electricity_total, 0.5) AS median_load,
       CAST(sum(CASE WHEN is_holiday = 1 THEN 1 ELSE 0 END) AS BIGINT) AS holiday_days,
       CAST(sum(CASE WHEN is_weekend = 1 THEN 1 ELSE 0 END) AS BIGINT) AS weekend_days
FROM merged_daily_dataset GROUP BY 1
