-- needs: current_readings
-- Daily roll-up of current readings per meter and wall-clock date.
SELECT meter_id, CAST(reading_ts AS DATE) AS date,
       sum(load_mw) AS electricity_total, avg(load_mw) AS electricity_mean,
       max(load_mw) AS electricity_max, min(load_mw) AS electricity_min,
       count(load_mw) AS n_readings
FROM current_readings
GROUP BY 1, 2
