-- needs: merged_daily_dataset
WITH long AS (
    SELECT meter_id, 'season' AS grouping, season AS group_value, electricity_total AS v
    FROM merged_daily_dataset WHERE electricity_total IS NOT NULL
    UNION ALL
    SELECT meter_id, 'dayofweek', CAST(dayofweek AS VARCHAR), electricity_total
    FROM merged_daily_dataset WHERE electricity_total IS NOT NULL
), q AS (
    SELECT meter_id, grouping, group_value, count(*) AS n, quantile_cont(v, 0.25) AS q1,
           quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY 1, 2, 3
)
SELECT q.meter_id, q.grouping, q.group_value, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_high,
       CAST(sum(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM q JOIN long l ON q.meter_id = l.meter_id AND q.grouping = l.grouping AND q.group_value = l.group_value
GROUP BY q.meter_id, q.grouping, q.group_value, q.n, q.q1, q.median, q.q3
