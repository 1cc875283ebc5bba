-- needs: merged_daily_dataset
SELECT meter_id, date, electricity_total,
       CASE WHEN count(electricity_total) OVER w = 30 THEN avg(electricity_total) OVER w END AS ma_30
FROM merged_daily_dataset
WINDOW w AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
