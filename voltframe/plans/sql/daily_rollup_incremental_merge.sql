-- needs: daily_load_rollup
-- The daily roll-up plus the latest arrival among all rows of each meter-day.
SELECT d.*, a.last_received_at
FROM daily_load_rollup d
JOIN (SELECT meter_id, CAST(reading_ts AS DATE) AS date, max(received_at) AS last_received_at
      FROM meter_readings GROUP BY 1, 2) a
  ON d.meter_id = a.meter_id AND d.date = a.date
