-- needs: daily_load_rollup
-- Persistence and weekly-naive forecasts of the daily total, scored on each
-- meter's hold-out tail (positions >= floor(n*0.85) + 28).
WITH s AS (
    SELECT meter_id, date, electricity_total AS truth,
           row_number() OVER (PARTITION BY meter_id ORDER BY date) - 1 AS pos,
           count(*) OVER (PARTITION BY meter_id) AS n,
           lag(electricity_total, 1) OVER (PARTITION BY meter_id ORDER BY date) AS p1,
           lag(electricity_total, 7) OVER (PARTITION BY meter_id ORDER BY date) AS p7
    FROM daily_load_rollup WHERE electricity_total IS NOT NULL
), scored AS (
    SELECT meter_id, 'persistence' AS model, truth, p1 AS pred FROM s
    WHERE pos >= CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT) + 28
    UNION ALL
    SELECT meter_id, 'weekly_naive', truth, p7 FROM s
    WHERE pos >= CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT) + 28
)
SELECT meter_id, model, count(*) AS n_scored,
       sqrt(avg((truth - pred) * (truth - pred))) AS rmse,
       avg(abs(truth - pred)) AS mae,
       CASE WHEN sum(CASE WHEN truth = 0 THEN 1 ELSE 0 END) = 0
            THEN 100 * avg(abs(truth - pred) / abs(truth)) END AS mape,
       CASE WHEN var_pop(truth) > 0
            THEN 1 - avg((truth - pred) * (truth - pred)) / var_pop(truth) END AS r2
FROM scored GROUP BY 1, 2
