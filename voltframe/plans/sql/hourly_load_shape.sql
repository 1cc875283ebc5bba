-- needs: current_readings
SELECT meter_id,
       CASE WHEN month(reading_ts) IN (3, 4, 5) THEN 'spring' WHEN month(reading_ts) IN (6, 7, 8) THEN 'summer'
            WHEN month(reading_ts) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
       CASE WHEN isodow(reading_ts) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(reading_ts) AS INTEGER) AS hour,
       avg(load_mw) AS mean_load, CAST(count(*) AS BIGINT) AS n_readings
FROM current_readings WHERE load_mw IS NOT NULL
GROUP BY 1, 2, 3, 4
