-- needs: daily_load_rollup
-- Every day between each meter's first and last daily row.
WITH spans AS (
    SELECT meter_id, min(date) AS first_day, max(date) AS last_day FROM daily_load_rollup GROUP BY 1
), spine AS (
    SELECT meter_id, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                                 INTERVAL 1 DAY)) AS DATE) AS date
    FROM spans
)
SELECT s.meter_id, s.date, d.electricity_total,
       CASE WHEN d.date IS NULL THEN 1 ELSE 0 END AS is_missing
FROM spine s LEFT JOIN daily_load_rollup d ON s.meter_id = d.meter_id AND s.date = d.date
