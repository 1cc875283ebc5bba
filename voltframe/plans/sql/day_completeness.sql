-- needs: current_readings
-- Expected readings per local day (23 or 25 hours on US clock-change Sundays).
WITH per_day AS (
    SELECT meter_id, CAST(reading_ts AS DATE) AS date, count(load_mw) AS present
    FROM current_readings GROUP BY 1, 2
), spans AS (
    SELECT p.meter_id, m.interval_minutes, min(p.date) AS f, max(p.date) AS l
    FROM per_day p JOIN meters m ON p.meter_id = m.meter_id
    WHERE m.interval_minutes IS NOT NULL GROUP BY 1, 2
), spine AS (
    SELECT meter_id, interval_minutes,
           CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM spans
), hours AS (
    SELECT *, CASE
        WHEN year(date) <= 2006 AND month(date) = 4 AND isodow(date) = 7 AND day(date) <= 7 THEN 23
        WHEN year(date) >= 2007 AND month(date) = 3 AND isodow(date) = 7 AND day(date) BETWEEN 8 AND 14 THEN 23
        WHEN year(date) <= 2006 AND month(date) = 10 AND isodow(date) = 7 AND day(date) >= 25 THEN 25
        WHEN year(date) >= 2007 AND month(date) = 11 AND isodow(date) = 7 AND day(date) <= 7 THEN 25
        ELSE 24 END AS day_hours
    FROM spine
)
SELECT h.meter_id, h.date, CAST(h.day_hours AS INTEGER) AS day_hours,
       CAST(h.day_hours * 60 / h.interval_minutes AS INTEGER) AS expected_readings,
       CAST(coalesce(p.present, 0) AS BIGINT) AS present_readings,
       CASE WHEN coalesce(p.present, 0) >= h.day_hours * 60 / h.interval_minutes THEN 1 ELSE 0 END AS is_complete
FROM hours h LEFT JOIN per_day p ON h.meter_id = p.meter_id AND h.date = p.date
