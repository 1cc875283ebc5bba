-- needs: feature_frame_build, time_split_assign
-- Inputs and target scaled with each meter's training parameters, with the
-- true load and the previous load within the split.
WITH j AS (
    SELECT f.*, t.split, t.position FROM feature_frame_build f
    JOIN time_split_assign t ON f.meter_id = t.meter_id AND f.date = t.date
), s AS (
    SELECT meter_id,
           avg(tavg) AS tavg__mean, CASE WHEN stddev_pop(tavg) = 0 THEN 1.0 ELSE stddev_pop(tavg) END AS tavg__scale,
           avg(tmax) AS tmax__mean, CASE WHEN stddev_pop(tmax) = 0 THEN 1.0 ELSE stddev_pop(tmax) END AS tmax__scale,
           avg(tmin) AS tmin__mean, CASE WHEN stddev_pop(tmin) = 0 THEN 1.0 ELSE stddev_pop(tmin) END AS tmin__scale,
           avg(prcp) AS prcp__mean, CASE WHEN stddev_pop(prcp) = 0 THEN 1.0 ELSE stddev_pop(prcp) END AS prcp__scale,
           avg(wspd) AS wspd__mean, CASE WHEN stddev_pop(wspd) = 0 THEN 1.0 ELSE stddev_pop(wspd) END AS wspd__scale,
           avg(pres) AS pres__mean, CASE WHEN stddev_pop(pres) = 0 THEN 1.0 ELSE stddev_pop(pres) END AS pres__scale,
           avg(rhum) AS rhum__mean, CASE WHEN stddev_pop(rhum) = 0 THEN 1.0 ELSE stddev_pop(rhum) END AS rhum__scale,
           avg(tsun) AS tsun__mean, CASE WHEN stddev_pop(tsun) = 0 THEN 1.0 ELSE stddev_pop(tsun) END AS tsun__scale,
           avg(year) AS year__mean, CASE WHEN stddev_pop(year) = 0 THEN 1.0 ELSE stddev_pop(year) END AS year__scale,
           avg(month) AS month__mean, CASE WHEN stddev_pop(month) = 0 THEN 1.0 ELSE stddev_pop(month) END AS month__scale,
           avg(day) AS day__mean, CASE WHEN stddev_pop(day) = 0 THEN 1.0 ELSE stddev_pop(day) END AS day__scale,
           avg(dayofweek) AS dayofweek__mean, CASE WHEN stddev_pop(dayofweek) = 0 THEN 1.0 ELSE stddev_pop(dayofweek) END AS dayofweek__scale,
           avg(dayofyear) AS dayofyear__mean, CASE WHEN stddev_pop(dayofyear) = 0 THEN 1.0 ELSE stddev_pop(dayofyear) END AS dayofyear__scale,
           avg(quarter) AS quarter__mean, CASE WHEN stddev_pop(quarter) = 0 THEN 1.0 ELSE stddev_pop(quarter) END AS quarter__scale,
           avg(weekofyear) AS weekofyear__mean, CASE WHEN stddev_pop(weekofyear) = 0 THEN 1.0 ELSE stddev_pop(weekofyear) END AS weekofyear__scale,
           avg(is_weekend) AS is_weekend__mean, CASE WHEN stddev_pop(is_weekend) = 0 THEN 1.0 ELSE stddev_pop(is_weekend) END AS is_weekend__scale,
           avg(is_holiday) AS is_holiday__mean, CASE WHEN stddev_pop(is_holiday) = 0 THEN 1.0 ELSE stddev_pop(is_holiday) END AS is_holiday__scale,
           avg(is_workday) AS is_workday__mean, CASE WHEN stddev_pop(is_workday) = 0 THEN 1.0 ELSE stddev_pop(is_workday) END AS is_workday__scale,
           avg(month_sin) AS month_sin__mean, CASE WHEN stddev_pop(month_sin) = 0 THEN 1.0 ELSE stddev_pop(month_sin) END AS month_sin__scale,
           avg(month_cos) AS month_cos__mean, CASE WHEN stddev_pop(month_cos) = 0 THEN 1.0 ELSE stddev_pop(month_cos) END AS month_cos__scale,
           avg(dayofweek_sin) AS dayofweek_sin__mean, CASE WHEN stddev_pop(dayofweek_sin) = 0 THEN 1.0 ELSE stddev_pop(dayofweek_sin) END AS dayofweek_sin__scale,
           avg(dayofweek_cos) AS dayofweek_cos__mean, CASE WHEN stddev_pop(dayofweek_cos) = 0 THEN 1.0 ELSE stddev_pop(dayofweek_cos) END AS dayofweek_cos__scale,
           avg(lag_1) AS lag_1__mean, CASE WHEN stddev_pop(lag_1) = 0 THEN 1.0 ELSE stddev_pop(lag_1) END AS lag_1__scale,
           avg(lag_2) AS lag_2__mean, CASE WHEN stddev_pop(lag_2) = 0 THEN 1.0 ELSE stddev_pop(lag_2) END AS lag_2__scale,
           avg(lag_3) AS lag_3__mean, CASE WHEN stddev_pop(lag_3) = 0 THEN 1.0 ELSE stddev_pop(lag_3) END AS lag_3__scale,
           avg(lag_7) AS lag_7__mean, CASE WHEN stddev_pop(lag_7) = 0 THEN 1.0 ELSE stddev_pop(lag_7) END AS lag_7__scale,
           avg(lag_14) AS lag_14__mean, CASE WHEN stddev_pop(lag_14) = 0 THEN 1.0 ELSE stddev_pop(lag_14) END AS lag_14__scale,
           avg(lag_30) AS lag_30__mean, CASE WHEN stddev_pop(lag_30) = 0 THEN 1.0 ELSE stddev_pop(lag_30) END AS lag_30__scale,
           avg(rolling_mean_7) AS rolling_mean_7__mean, CASE WHEN stddev_pop(rolling_mean_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_mean_7) END AS rolling_mean_7__scale,
           avg(rolling_std_7) AS rolling_std_7__mean, CASE WHEN stddev_pop(rolling_std_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_std_7) END AS rolling_std_7__scale,
           avg(rolling_max_7) AS rolling_max_7__mean, CASE WHEN stddev_pop(rolling_max_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_max_7) END AS rolling_max_7__scale,
           avg(rolling_min_7) AS rolling_min_7__mean, CASE WHEN stddev_pop(rolling_min_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_min_7) END AS rolling_min_7__scale,
           avg(rolling_mean_30) AS rolling_mean_30__mean, CASE WHEN stddev_pop(rolling_mean_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_mean_30) END AS rolling_mean_30__scale,
           avg(rolling_std_30) AS rolling_std_30__mean, CASE WHEN stddev_pop(rolling_std_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_std_30) END AS rolling_std_30__scale,
           avg(rolling_max_30) AS rolling_max_30__mean, CASE WHEN stddev_pop(rolling_max_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_max_30) END AS rolling_max_30__scale,
           avg(rolling_min_30) AS rolling_min_30__mean, CASE WHEN stddev_pop(rolling_min_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_min_30) END AS rolling_min_30__scale,
           avg(diff_lag_1) AS diff_lag_1__mean, CASE WHEN stddev_pop(diff_lag_1) = 0 THEN 1.0 ELSE stddev_pop(diff_lag_1) END AS diff_lag_1__scale,
           avg(diff_lag_7) AS diff_lag_7__mean, CASE WHEN stddev_pop(diff_lag_7) = 0 THEN 1.0 ELSE stddev_pop(diff_lag_7) END AS diff_lag_7__scale,
           avg(CDD) AS CDD__mean, CASE WHEN stddev_pop(CDD) = 0 THEN 1.0 ELSE stddev_pop(CDD) END AS CDD__scale,
           avg(HDD) AS HDD__mean, CASE WHEN stddev_pop(HDD) = 0 THEN 1.0 ELSE stddev_pop(HDD) END AS HDD__scale,
           avg(tavg_sq) AS tavg_sq__mean, CASE WHEN stddev_pop(tavg_sq) = 0 THEN 1.0 ELSE stddev_pop(tavg_sq) END AS tavg_sq__scale,
           avg(temp_range) AS temp_range__mean, CASE WHEN stddev_pop(temp_range) = 0 THEN 1.0 ELSE stddev_pop(temp_range) END AS temp_range__scale,
           avg(season_autumn) AS season_autumn__mean, CASE WHEN stddev_pop(season_autumn) = 0 THEN 1.0 ELSE stddev_pop(season_autumn) END AS season_autumn__scale,
           avg(season_spring) AS season_spring__mean, CASE WHEN stddev_pop(season_spring) = 0 THEN 1.0 ELSE stddev_pop(season_spring) END AS season_spring__scale,
           avg(season_summer) AS season_summer__mean, CASE WHEN stddev_pop(season_summer) = 0 THEN 1.0 ELSE stddev_pop(season_summer) END AS season_summer__scale,
           avg(season_winter) AS season_winter__mean, CASE WHEN stddev_pop(season_winter) = 0 THEN 1.0 ELSE stddev_pop(season_winter) END AS season_winter__scale,
           avg(target_diff) AS target_diff__mean, CASE WHEN stddev_pop(target_diff) = 0 THEN 1.0 ELSE stddev_pop(target_diff) END AS target_diff__scale
    FROM j WHERE split = 'train' GROUP BY 1
)
SELECT f.meter_id, f.date, f.split, f.position, f.electricity_total AS truth,
       coalesce(lag(f.electricity_total) OVER (PARTITION BY f.meter_id, f.split ORDER BY f.date), f.electricity_total) AS prev,
       (f.target_diff - s.target_diff__mean) / s.target_diff__scale AS target_scaled,
       CAST((f.tavg - s.tavg__mean) / s.tavg__scale AS DOUBLE) AS tavg,
       CAST((f.tmax - s.tmax__mean) / s.tmax__scale AS DOUBLE) AS tmax,
       CAST((f.tmin - s.tmin__mean) / s.tmin__scale AS DOUBLE) AS tmin,
       CAST((f.prcp - s.prcp__mean) / s.prcp__scale AS DOUBLE) AS prcp,
       CAST((f.wspd - s.wspd__mean) / s.wspd__scale AS DOUBLE) AS wspd,
       CAST((f.pres - s.pres__mean) / s.pres__scale AS DOUBLE) AS pres,
       CAST((f.rhum - s.rhum__mean) / s.rhum__scale AS DOUBLE) AS rhum,
       CAST((f.tsun - s.tsun__mean) / s.tsun__scale AS DOUBLE) AS tsun,
       CAST((f.year - s.year__mean) / s.year__scale AS DOUBLE) AS year,
       CAST((f.month - s.month__mean) / s.month__scale AS DOUBLE) AS month,
       CAST((f.day - s.day__mean) / s.day__scale AS DOUBLE) AS day,
       CAST((f.dayofweek - s.dayofweek__mean) / s.dayofweek__scale AS DOUBLE) AS dayofweek,
       CAST((f.dayofyear - s.dayofyear__mean) / s.dayofyear__scale AS DOUBLE) AS dayofyear,
       CAST((f.quarter - s.quarter__mean) / s.quarter__scale AS DOUBLE) AS quarter,
       CAST((f.weekofyear - s.weekofyear__mean) / s.weekofyear__scale AS DOUBLE) AS weekofyear,
       CAST((f.is_weekend - s.is_weekend__mean) / s.is_weekend__scale AS DOUBLE) AS is_weekend,
       CAST((f.is_holiday - s.is_holiday__mean) / s.is_holiday__scale AS DOUBLE) AS is_holiday,
       CAST((f.is_workday - s.is_workday__mean) / s.is_workday__scale AS DOUBLE) AS is_workday,
       CAST((f.month_sin - s.month_sin__mean) / s.month_sin__scale AS DOUBLE) AS month_sin,
       CAST((f.month_cos - s.month_cos__mean) / s.month_cos__scale AS DOUBLE) AS month_cos,
       CAST((f.dayofweek_sin - s.dayofweek_sin__mean) / s.dayofweek_sin__scale AS DOUBLE) AS dayofweek_sin,
       CAST((f.dayofweek_cos - s.dayofweek_cos__mean) / s.dayofweek_cos__scale AS DOUBLE) AS dayofweek_cos,
       CAST((f.lag_1 - s.lag_1__mean) / s.lag_1__scale AS DOUBLE) AS lag_1,
       CAST((f.lag_2 - s.lag_2__mean) / s.lag_2__scale AS DOUBLE) AS lag_2,
       CAST((f.lag_3 - s.lag_3__mean) / s.lag_3__scale AS DOUBLE) AS lag_3,
       CAST((f.lag_7 - s.lag_7__mean) / s.lag_7__scale AS DOUBLE) AS lag_7,
       CAST((f.lag_14 - s.lag_14__mean) / s.lag_14__scale AS DOUBLE) AS lag_14,
       CAST((f.lag_30 - s.lag_30__mean) / s.lag_30__scale AS DOUBLE) AS lag_30,
       CAST((f.rolling_mean_7 - s.rolling_mean_7__mean) / s.rolling_mean_7__scale AS DOUBLE) AS rolling_mean_7,
       CAST((f.rolling_std_7 - s.rolling_std_7__mean) / s.rolling_std_7__scale AS DOUBLE) AS rolling_std_7,
       CAST((f.rolling_max_7 - s.rolling_max_7__mean) / s.rolling_max_7__scale AS DOUBLE) AS rolling_max_7,
       CAST((f.rolling_min_7 - s.rolling_min_7__mean) / s.rolling_min_7__scale AS DOUBLE) AS rolling_min_7,
       CAST((f.rolling_mean_30 - s.rolling_mean_30__mean) / s.rolling_mean_30__scale AS DOUBLE) AS rolling_mean_30,
       CAST((f.rolling_std_30 - s.rolling_std_30__mean) / s.rolling_std_30__scale AS DOUBLE) AS rolling_std_30,
       CAST((f.rolling_max_30 - s.rolling_max_30__mean) / s.rolling_max_30__scale AS DOUBLE) AS rolling_max_30,
       CAST((f.rolling_min_30 - s.rolling_min_30__mean) / s.rolling_min_30__scale AS DOUBLE) AS rolling_min_30,
       CAST((f.diff_lag_1 - s.diff_lag_1__mean) / s.diff_lag_1__scale AS DOUBLE) AS diff_lag_1,
       CAST((f.diff_lag_7 - s.diff_lag_7__mean) / s.diff_lag_7__scale AS DOUBLE) AS diff_lag_7,
       CAST((f.CDD - s.CDD__mean) / s.CDD__scale AS DOUBLE) AS CDD,
       CAST((f.HDD - s.HDD__mean) / s.HDD__scale AS DOUBLE) AS HDD,
       CAST((f.tavg_sq - s.tavg_sq__mean) / s.tavg_sq__scale AS DOUBLE) AS tavg_sq,
       CAST((f.temp_range - s.temp_range__mean) / s.temp_range__scale AS DOUBLE) AS temp_range,
       CAST((f.season_autumn - s.season_autumn__mean) / s.season_autumn__scale AS DOUBLE) AS season_autumn,
       CAST((f.season_spring - s.season_spring__mean) / s.season_spring__scale AS DOUBLE) AS season_spring,
       CAST((f.season_summer - s.season_summer__mean) / s.season_summer__scale AS DOUBLE) AS season_summer,
       CAST((f.season_winter - s.season_winter__mean) / s.season_winter__scale AS DOUBLE) AS season_winter
FROM j f JOIN s ON f.meter_id = s.meter_id
