-- needs: merged_daily_dataset
-- Half-filled rule over the joined, gap-filled table (no column of these tables is dropped).
WITH c AS (
    SELECT 'electricity_total' AS column_name, count(electricity_total) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'electricity_mean' AS column_name, count(electricity_mean) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'electricity_max' AS column_name, count(electricity_max) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'electricity_min' AS column_name, count(electricity_min) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'tavg' AS column_name, count(tavg) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'tmax' AS column_name, count(tmax) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'tmin' AS column_name, count(tmin) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'prcp' AS column_name, count(prcp) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'wspd' AS column_name, count(wspd) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'pres' AS column_name, count(pres) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'rhum' AS column_name, count(rhum) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'tsun' AS column_name, count(tsun) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'year' AS column_name, count(year) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'month' AS column_name, count(month) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'day' AS column_name, count(day) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'dayofweek' AS column_name, count(dayofweek) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'dayofyear' AS column_name, count(dayofyear) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'quarter' AS column_name, count(quarter) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'weekofyear' AS column_name, count(weekofyear) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'season' AS column_name, count(season) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'is_weekend' AS column_name, count(is_weekend) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'is_holiday' AS column_name, count(is_holiday) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'is_workday' AS column_name, count(is_workday) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'month_sin' AS column_name, count(month_sin) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'month_cos' AS column_name, count(month_cos) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'dayofweek_sin' AS column_name, count(dayofweek_sin) AS non_null FROM merged_daily_dataset
    UNION ALL SELECT 'dayofweek_cos' AS column_name, count(dayofweek_cos) AS non_null FROM merged_daily_dataset
), r AS (SELECT count(*) AS rows FROM merged_daily_dataset)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null,
       CAST(floor(rows * CAST(0.5 AS DOUBLE)) AS BIGINT) AS threshold,
       CASE WHEN non_null >= floor(rows * CAST(0.5 AS DOUBLE)) THEN 1 ELSE 0 END AS kept
FROM c, r
