-- needs: daily_load_rollup, weather_payload_ingest
-- Daily load joined with the meter's station weather and the calendar; six
-- weather columns filled forward then backward within each meter.
WITH joined AS (
    SELECT d.meter_id, d.date, d.electricity_total, d.electricity_mean, d.electricity_max, d.electricity_min,
           w.tavg, w.tmax, w.tmin, w.prcp, w.wspd, w.pres, w.rhum, w.tsun
    FROM daily_load_rollup d
    LEFT JOIN meters m ON d.meter_id = m.meter_id
    LEFT JOIN weather_payload_ingest w ON w.station_id = m.station_id AND w.date = d.date
), filled AS (
    SELECT meter_id, date, electricity_total, electricity_mean, electricity_max, electricity_min,
           coalesce(tavg, last_value(tavg IGNORE NULLS) OVER running, first_value(tavg IGNORE NULLS) OVER whole) AS tavg,
           coalesce(tmax, last_value(tmax IGNORE NULLS) OVER running, first_value(tmax IGNORE NULLS) OVER whole) AS tmax,
           coalesce(tmin, last_value(tmin IGNORE NULLS) OVER running, first_value(tmin IGNORE NULLS) OVER whole) AS tmin,
           coalesce(prcp, last_value(prcp IGNORE NULLS) OVER running, first_value(prcp IGNORE NULLS) OVER whole) AS prcp,
           coalesce(wspd, last_value(wspd IGNORE NULLS) OVER running, first_value(wspd IGNORE NULLS) OVER whole) AS wspd,
           coalesce(pres, last_value(pres IGNORE NULLS) OVER running, first_value(pres IGNORE NULLS) OVER whole) AS pres,
           rhum, tsun
    FROM joined
    WINDOW running AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           whole AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), cal AS (
    SELECT *,
           CAST(CASE WHEN ((month(date) = 1 AND day(date) = 1 AND isodow(date) <= 5) OR (isodow(date) = 5 AND month(date + 1) = 1 AND day(date + 1) = 1) OR (isodow(date) = 1 AND month(date - 1) = 1 AND day(date - 1) = 1)) OR
              (((month(date) = 6 AND day(date) = 19 AND isodow(date) <= 5) OR (isodow(date) = 5 AND month(date + 1) = 6 AND day(date + 1) = 19) OR (isodow(date) = 1 AND month(date - 1) = 6 AND day(date - 1) = 19)) AND date >= DATE '2021-06-18') OR
              ((month(date) = 7 AND day(date) = 4 AND isodow(date) <= 5) OR (isodow(date) = 5 AND month(date + 1) = 7 AND day(date + 1) = 4) OR (isodow(date) = 1 AND month(date - 1) = 7 AND day(date - 1) = 4)) OR
              ((month(date) = 11 AND day(date) = 11 AND isodow(date) <= 5) OR (isodow(date) = 5 AND month(date + 1) = 11 AND day(date + 1) = 11) OR (isodow(date) = 1 AND month(date - 1) = 11 AND day(date - 1) = 11)) OR
              ((month(date) = 12 AND day(date) = 25 AND isodow(date) <= 5) OR (isodow(date) = 5 AND month(date + 1) = 12 AND day(date + 1) = 25) OR (isodow(date) = 1 AND month(date - 1) = 12 AND day(date - 1) = 25)) OR
              ((month(date) = 1 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21) AND year(date) >= 1986) OR
              (month(date) = 2 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21) OR
              (month(date) = 5 AND isodow(date) = 1 AND day(date) BETWEEN 25 AND 31) OR
              (month(date) = 9 AND isodow(date) = 1 AND day(date) BETWEEN 1 AND 7) OR
              (month(date) = 10 AND isodow(date) = 1 AND day(date) BETWEEN 8 AND 14) OR
              (month(date) = 11 AND isodow(date) = 4 AND day(date) BETWEEN 22 AND 28) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
           CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
    FROM filled
)
SELECT meter_id, date, electricity_total, electricity_mean, electricity_max, electricity_min,
       tavg, tmax, tmin, prcp, wspd, pres, rhum, tsun,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(date) AS INTEGER) AS dayofyear, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(weekofyear(date) AS INTEGER) AS weekofyear,
       CASE WHEN month(date) IN (3, 4, 5) THEN 'spring' WHEN month(date) IN (6, 7, 8) THEN 'summer'
            WHEN month(date) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
       is_weekend, is_holiday,
       CAST(CASE WHEN is_weekend = 0 AND is_holiday = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_workday,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_cos
FROM cal
