-- needs: merged_daily_dataset
SELECT * FROM (
    SELECT meter_id, 'electricity_total' AS column_name, CAST(count(*) - count(electricity_total) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'electricity_mean' AS column_name, CAST(count(*) - count(electricity_mean) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'electricity_max' AS column_name, CAST(count(*) - count(electricity_max) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'electricity_min' AS column_name, CAST(count(*) - count(electricity_min) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'tavg' AS column_name, CAST(count(*) - count(tavg) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'tmax' AS column_name, CAST(count(*) - count(tmax) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'tmin' AS column_name, CAST(count(*) - count(tmin) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'prcp' AS column_name, CAST(count(*) - count(prcp) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'wspd' AS column_name, CAST(count(*) - count(wspd) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'pres' AS column_name, CAST(count(*) - count(pres) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'rhum' AS column_name, CAST(count(*) - count(rhum) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'tsun' AS column_name, CAST(count(*) - count(tsun) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'year' AS column_name, CAST(count(*) - count(year) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'month' AS column_name, CAST(count(*) - count(month) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'day' AS column_name, CAST(count(*) - count(day) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofweek' AS column_name, CAST(count(*) - count(dayofweek) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofyear' AS column_name, CAST(count(*) - count(dayofyear) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'quarter' AS column_name, CAST(count(*) - count(quarter) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'weekofyear' AS column_name, CAST(count(*) - count(weekofyear) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'season' AS column_name, CAST(count(*) - count(season) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'is_weekend' AS column_name, CAST(count(*) - count(is_weekend) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'is_holiday' AS column_name, CAST(count(*) - count(is_holiday) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'is_workday' AS column_name, CAST(count(*) - count(is_workday) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'month_sin' AS column_name, CAST(count(*) - count(month_sin) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'month_cos' AS column_name, CAST(count(*) - count(month_cos) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofweek_sin' AS column_name, CAST(count(*) - count(dayofweek_sin) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
    UNION ALL SELECT meter_id, 'dayofweek_cos' AS column_name, CAST(count(*) - count(dayofweek_cos) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS rows FROM merged_daily_dataset GROUP BY 1
) WHERE null_count > 0
