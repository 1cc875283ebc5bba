-- needs: merged_daily_dataset
SELECT meter_id,
       arg_min(date, (-electricity_total, date)) AS max_date, max(electricity_total) AS max_load,
       arg_min(date, (electricity_total, date)) AS min_date, min(electricity_total) AS min_load
FROM merged_daily_dataset WHERE electricity_total IS NOT NULL GROUP BY 1
