-- needs: feature_frame_build, time_split_assign
-- Mean and population std (1 when 0) of every input and the target on training rows.
WITH tr AS (
    SELECT f.* FROM feature_frame_build f JOIN time_split_assign t ON f.meter_id = t.meter_id AND f.date = t.date
    WHERE t.split = 'train'
)
SELECT meter_id, 'tavg' AS feature, avg(tavg) AS mean, CASE WHEN stddev_pop(tavg) = 0 THEN 1.0 ELSE stddev_pop(tavg) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'tmax' AS feature, avg(tmax) AS mean, CASE WHEN stddev_pop(tmax) = 0 THEN 1.0 ELSE stddev_pop(tmax) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'tmin' AS feature, avg(tmin) AS mean, CASE WHEN stddev_pop(tmin) = 0 THEN 1.0 ELSE stddev_pop(tmin) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'prcp' AS feature, avg(prcp) AS mean, CASE WHEN stddev_pop(prcp) = 0 THEN 1.0 ELSE stddev_pop(prcp) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'wspd' AS feature, avg(wspd) AS mean, CASE WHEN stddev_pop(wspd) = 0 THEN 1.0 ELSE stddev_pop(wspd) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'pres' AS feature, avg(pres) AS mean, CASE WHEN stddev_pop(pres) = 0 THEN 1.0 ELSE stddev_pop(pres) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rhum' AS feature, avg(rhum) AS mean, CASE WHEN stddev_pop(rhum) = 0 THEN 1.0 ELSE stddev_pop(rhum) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'tsun' AS feature, avg(tsun) AS mean, CASE WHEN stddev_pop(tsun) = 0 THEN 1.0 ELSE stddev_pop(tsun) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'year' AS feature, avg(year) AS mean, CASE WHEN stddev_pop(year) = 0 THEN 1.0 ELSE stddev_pop(year) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'month' AS feature, avg(month) AS mean, CASE WHEN stddev_pop(month) = 0 THEN 1.0 ELSE stddev_pop(month) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'day' AS feature, avg(day) AS mean, CASE WHEN stddev_pop(day) = 0 THEN 1.0 ELSE stddev_pop(day) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofweek' AS feature, avg(dayofweek) AS mean, CASE WHEN stddev_pop(dayofweek) = 0 THEN 1.0 ELSE stddev_pop(dayofweek) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofyear' AS feature, avg(dayofyear) AS mean, CASE WHEN stddev_pop(dayofyear) = 0 THEN 1.0 ELSE stddev_pop(dayofyear) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'quarter' AS feature, avg(quarter) AS mean, CASE WHEN stddev_pop(quarter) = 0 THEN 1.0 ELSE stddev_pop(quarter) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'weekofyear' AS feature, avg(weekofyear) AS mean, CASE WHEN stddev_pop(weekofyear) = 0 THEN 1.0 ELSE stddev_pop(weekofyear) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'is_weekend' AS feature, avg(is_weekend) AS mean, CASE WHEN stddev_pop(is_weekend) = 0 THEN 1.0 ELSE stddev_pop(is_weekend) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'is_holiday' AS feature, avg(is_holiday) AS mean, CASE WHEN stddev_pop(is_holiday) = 0 THEN 1.0 ELSE stddev_pop(is_holiday) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'is_workday' AS feature, avg(is_workday) AS mean, CASE WHEN stddev_pop(is_workday) = 0 THEN 1.0 ELSE stddev_pop(is_workday) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'month_sin' AS feature, avg(month_sin) AS mean, CASE WHEN stddev_pop(month_sin) = 0 THEN 1.0 ELSE stddev_pop(month_sin) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'month_cos' AS feature, avg(month_cos) AS mean, CASE WHEN stddev_pop(month_cos) = 0 THEN 1.0 ELSE stddev_pop(month_cos) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofweek_sin' AS feature, avg(dayofweek_sin) AS mean, CASE WHEN stddev_pop(dayofweek_sin) = 0 THEN 1.0 ELSE stddev_pop(dayofweek_sin) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofweek_cos' AS feature, avg(dayofweek_cos) AS mean, CASE WHEN stddev_pop(dayofweek_cos) = 0 THEN 1.0 ELSE stddev_pop(dayofweek_cos) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'lag_1' AS feature, avg(lag_1) AS mean, CASE WHEN stddev_pop(lag_1) = 0 THEN 1.0 ELSE stddev_pop(lag_1) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'lag_2' AS feature, avg(lag_2) AS mean, CASE WHEN stddev_pop(lag_2) = 0 THEN 1.0 ELSE stddev_pop(lag_2) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'lag_3' AS feature, avg(lag_3) AS mean, CASE WHEN stddev_pop(lag_3) = 0 THEN 1.0 ELSE stddev_pop(lag_3) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'lag_7' AS feature, avg(lag_7) AS mean, CASE WHEN stddev_pop(lag_7) = 0 THEN 1.0 ELSE stddev_pop(lag_7) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'lag_14' AS feature, avg(lag_14) AS mean, CASE WHEN stddev_pop(lag_14) = 0 THEN 1.0 ELSE stddev_pop(lag_14) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'lag_30' AS feature, avg(lag_30) AS mean, CASE WHEN stddev_pop(lag_30) = 0 THEN 1.0 ELSE stddev_pop(lag_30) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_mean_7' AS feature, avg(rolling_mean_7) AS mean, CASE WHEN stddev_pop(rolling_mean_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_mean_7) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_std_7' AS feature, avg(rolling_std_7) AS mean, CASE WHEN stddev_pop(rolling_std_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_std_7) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_max_7' AS feature, avg(rolling_max_7) AS mean, CASE WHEN stddev_pop(rolling_max_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_max_7) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_min_7' AS feature, avg(rolling_min_7) AS mean, CASE WHEN stddev_pop(rolling_min_7) = 0 THEN 1.0 ELSE stddev_pop(rolling_min_7) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_mean_30' AS feature, avg(rolling_mean_30) AS mean, CASE WHEN stddev_pop(rolling_mean_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_mean_30) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_std_30' AS feature, avg(rolling_std_30) AS mean, CASE WHEN stddev_pop(rolling_std_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_std_30) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_max_30' AS feature, avg(rolling_max_30) AS mean, CASE WHEN stddev_pop(rolling_max_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_max_30) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'rolling_min_30' AS feature, avg(rolling_min_30) AS mean, CASE WHEN stddev_pop(rolling_min_30) = 0 THEN 1.0 ELSE stddev_pop(rolling_min_30) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'diff_lag_1' AS feature, avg(diff_lag_1) AS mean, CASE WHEN stddev_pop(diff_lag_1) = 0 THEN 1.0 ELSE stddev_pop(diff_lag_1) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'diff_lag_7' AS feature, avg(diff_lag_7) AS mean, CASE WHEN stddev_pop(diff_lag_7) = 0 THEN 1.0 ELSE stddev_pop(diff_lag_7) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'CDD' AS feature, avg(CDD) AS mean, CASE WHEN stddev_pop(CDD) = 0 THEN 1.0 ELSE stddev_pop(CDD) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'HDD' AS feature, avg(HDD) AS mean, CASE WHEN stddev_pop(HDD) = 0 THEN 1.0 ELSE stddev_pop(HDD) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'tavg_sq' AS feature, avg(tavg_sq) AS mean, CASE WHEN stddev_pop(tavg_sq) = 0 THEN 1.0 ELSE stddev_pop(tavg_sq) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'temp_range' AS feature, avg(temp_range) AS mean, CASE WHEN stddev_pop(temp_range) = 0 THEN 1.0 ELSE stddev_pop(temp_range) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'season_autumn' AS feature, avg(season_autumn) AS mean, CASE WHEN stddev_pop(season_autumn) = 0 THEN 1.0 ELSE stddev_pop(season_autumn) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'season_spring' AS feature, avg(season_spring) AS mean, CASE WHEN stddev_pop(season_spring) = 0 THEN 1.0 ELSE stddev_pop(season_spring) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'season_summer' AS feature, avg(season_summer) AS mean, CASE WHEN stddev_pop(season_summer) = 0 THEN 1.0 ELSE stddev_pop(season_summer) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'season_winter' AS feature, avg(season_winter) AS mean, CASE WHEN stddev_pop(season_winter) = 0 THEN 1.0 ELSE stddev_pop(season_winter) END AS scale FROM tr GROUP BY 1
    UNION ALL SELECT meter_id, 'target_diff' AS feature, avg(target_diff) AS mean, CASE WHEN stddev_pop(target_diff) = 0 THEN 1.0 ELSE stddev_pop(target_diff) END AS scale FROM tr GROUP BY 1
