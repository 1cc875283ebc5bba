-- needs: merged_daily_dataset
WITH m AS (
    SELECT meter_id, 'is_weekend' AS flag,
           avg(CASE WHEN is_weekend = 0 THEN electricity_total END) AS m0,
           avg(CASE WHEN is_weekend = 1 THEN electricity_total END) AS m1
    FROM merged_daily_dataset WHERE electricity_total IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT meter_id, 'is_holiday',
           avg(CASE WHEN is_holiday = 0 THEN electricity_total END),
           avg(CASE WHEN is_holiday = 1 THEN electricity_total END)
    FROM merged_daily_dataset WHERE electricity_total IS NOT NULL GROUP BY 1
)
SELECT meter_id, flag, m0, m1, m0 - m1 AS gap,
       CASE WHEN m0 <> 0 THEN (m0 - m1) / m0 * 100 END AS gap_pct
FROM m
