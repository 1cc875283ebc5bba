-- needs: merged_daily_dataset
SELECT meter_id, 'is_holiday' AS grouping, CAST(is_holiday AS VARCHAR) AS group_value,
       CAST(count(*) AS BIGINT) AS n, avg(electricity_total) AS mean_load, stddev_samp(electricity_total) AS std_load
FROM merged_daily_dataset WHERE electricity_total IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT meter_id, 'season', season, CAST(count(*) AS BIGINT), avg(electricity_total), stddev_samp(electricity_total)
FROM merged_daily_dataset WHERE electricity_total IS NOT NULL GROUP BY 1, 2, 3
