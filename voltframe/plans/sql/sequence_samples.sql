-- needs: prepared_dataset_store
-- 28-row input windows within each meter and split, oldest row first.
WITH w AS (
    SELECT meter_id, split, date, prev, truth, CAST(target_scaled AS FLOAT) AS label,
           row_number() OVER (PARTITION BY meter_id, split ORDER BY date) - 1 AS i,
           list([CAST(tavg AS FLOAT), CAST(tmax AS FLOAT), CAST(tmin AS FLOAT), CAST(prcp AS FLOAT), CAST(wspd AS FLOAT), CAST(pres AS FLOAT), CAST(rhum AS FLOAT), CAST(tsun AS FLOAT), CAST(year AS FLOAT), CAST(month AS FLOAT), CAST(day AS FLOAT), CAST(dayofweek AS FLOAT), CAST(dayofyear AS FLOAT), CAST(quarter AS FLOAT), CAST(weekofyear AS FLOAT), CAST(is_weekend AS FLOAT), CAST(is_holiday AS FLOAT), CAST(is_workday AS FLOAT), CAST(month_sin AS FLOAT), CAST(month_cos AS FLOAT), CAST(dayofweek_sin AS FLOAT), CAST(dayofweek_cos AS FLOAT), CAST(lag_1 AS FLOAT), CAST(lag_2 AS FLOAT), CAST(lag_3 AS FLOAT), CAST(lag_7 AS FLOAT), CAST(lag_14 AS FLOAT), CAST(lag_30 AS FLOAT), CAST(rolling_mean_7 AS FLOAT), CAST(rolling_std_7 AS FLOAT), CAST(rolling_max_7 AS FLOAT), CAST(rolling_min_7 AS FLOAT), CAST(rolling_mean_30 AS FLOAT), CAST(rolling_std_30 AS FLOAT), CAST(rolling_max_30 AS FLOAT), CAST(rolling_min_30 AS FLOAT), CAST(diff_lag_1 AS FLOAT), CAST(diff_lag_7 AS FLOAT), CAST(CDD AS FLOAT), CAST(HDD AS FLOAT), CAST(tavg_sq AS FLOAT), CAST(temp_range AS FLOAT), CAST(season_autumn AS FLOAT), CAST(season_spring AS FLOAT), CAST(season_summer AS FLOAT), CAST(season_winter AS FLOAT)]) OVER (PARTITION BY meter_id, split ORDER BY date
                               ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS x
    FROM prepared_dataset_store
)
SELECT meter_id, split, date, x, label, prev, truth FROM w WHERE i >= 28
