-- needs: merged_daily_dataset, balance_point_search, weather_payload_ingest
-- Monthly load with each day's weather effect replaced by that of the same day in all years.
WITH days AS (
    SELECT d.meter_id, d.date, d.electricity_total AS y, d.tavg AS t, m.station_id, b.base, b.heating_slope AS h, b.cooling_slope AS c
    FROM merged_daily_dataset d JOIN balance_point_search b USING (meter_id) JOIN meters m USING (meter_id)
    WHERE d.electricity_total IS NOT NULL AND d.tavg IS NOT NULL
), normal AS (
    SELECT d.meter_id, d.date, any_value(y) AS y,
           any_value(h * greatest(base - t, 0) + c * greatest(t - base, 0)) AS effect,
           avg(h * greatest(base - w.tavg, 0) + c * greatest(w.tavg - base, 0)) AS usual
    FROM days d JOIN weather_payload_ingest w
      ON w.station_id = d.station_id AND month(w.date) = month(d.date) AND day(w.date) = day(d.date)
    WHERE w.tavg IS NOT NULL
    GROUP BY 1, 2
)
SELECT meter_id, year(date) AS year, month(date) AS month, count(*) AS n_days, sum(y) AS actual_total,
       sum(y - effect + usual) AS normalized_total
FROM normal GROUP BY 1, 2, 3
