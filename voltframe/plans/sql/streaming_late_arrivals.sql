-- Distinct rows landing more than 48 hours after the end of their day (UTC).
WITH d AS (
    SELECT DISTINCT meter_id, reading_ts, load_mw, quality, received_at,
           (epoch(received_at) - (epoch(CAST(CAST(reading_ts AS DATE) AS TIMESTAMP)) + 86400)) / 3600.0 AS lateness
    FROM meter_readings
)
SELECT meter_id, CAST(reading_ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS late_rows,
       max(lateness) AS max_lateness_hours, min(received_at) AS first_late_received_at
FROM d WHERE lateness > 48 GROUP BY 1, 2
