-- needs: daily_load_rollup
WITH long AS (
    SELECT meter_id, 'electricity_total' AS column_name, electricity_total AS v FROM daily_load_rollup
    UNION ALL SELECT meter_id, 'electricity_mean', electricity_mean FROM daily_load_rollup
    UNION ALL SELECT meter_id, 'electricity_max', electricity_max FROM daily_load_rollup
    UNION ALL SELECT meter_id, 'electricity_min', electricity_min FROM daily_load_rollup
)
SELECT meter_id, column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY 1, 2
