-- needs: merged_daily_dataset
-- Model inputs per meter and day; offsets count rows; rows with any null dropped.
WITH f AS (
    SELECT meter_id, date, electricity_total, electricity_mean, electricity_max, electricity_min,
           electricity_total - lag(electricity_total, 1) OVER w AS target_diff,
           tavg, tmax, tmin, prcp, wspd, pres, rhum, tsun, year, month, day, dayofweek, dayofyear, quarter, weekofyear, is_weekend, is_holiday, is_workday, month_sin, month_cos, dayofweek_sin, dayofweek_cos,
           lag(electricity_total, 1) OVER w AS lag_1,
           lag(electricity_total, 2) OVER w AS lag_2,
           lag(electricity_total, 3) OVER w AS lag_3,
           lag(electricity_total, 7) OVER w AS lag_7,
           lag(electricity_total, 14) OVER w AS lag_14,
           lag(electricity_total, 30) OVER w AS lag_30,
           CASE WHEN count(electricity_total) OVER w7 = 7 THEN avg(electricity_total) OVER w7 END AS rolling_mean_7,
           CASE WHEN count(electricity_total) OVER w7 = 7 THEN stddev_samp(electricity_total) OVER w7 END AS rolling_std_7,
           CASE WHEN count(electricity_total) OVER w7 = 7 THEN max(electricity_total) OVER w7 END AS rolling_max_7,
           CASE WHEN count(electricity_total) OVER w7 = 7 THEN min(electricity_total) OVER w7 END AS rolling_min_7,
           CASE WHEN count(electricity_total) OVER w30 = 30 THEN avg(electricity_total) OVER w30 END AS rolling_mean_30,
           CASE WHEN count(electricity_total) OVER w30 = 30 THEN stddev_samp(electricity_total) OVER w30 END AS rolling_std_30,
           CASE WHEN count(electricity_total) OVER w30 = 30 THEN max(electricity_total) OVER w30 END AS rolling_max_30,
           CASE WHEN count(electricity_total) OVER w30 = 30 THEN min(electricity_total) OVER w30 END AS rolling_min_30,
           lag(electricity_total, 1) OVER w - lag(electricity_total, 2) OVER w AS diff_lag_1,
           lag(electricity_total, 7) OVER w - lag(electricity_total, 8) OVER w AS diff_lag_7,
           CASE WHEN tavg IS NOT NULL THEN greatest(tavg - 18, 0) END AS CDD,
           CASE WHEN tavg IS NOT NULL THEN greatest(18 - tavg, 0) END AS HDD,
           tavg * tavg AS tavg_sq, tmax - tmin AS temp_range,
           CAST(CASE WHEN season = 'autumn' THEN 1 ELSE 0 END AS INTEGER) AS season_autumn,
           CAST(CASE WHEN season = 'spring' THEN 1 ELSE 0 END AS INTEGER) AS season_spring,
           CAST(CASE WHEN season = 'summer' THEN 1 ELSE 0 END AS INTEGER) AS season_summer,
           CAST(CASE WHEN season = 'winter' THEN 1 ELSE 0 END AS INTEGER) AS season_winter
    FROM merged_daily_dataset
    WINDOW w AS (PARTITION BY meter_id ORDER BY date),
           w7 AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w30 AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL
