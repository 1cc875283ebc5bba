-- needs: merged_daily_dataset
WITH v AS (
    SELECT meter_id, CASE WHEN is_weekend = 1 THEN 'weekend' ELSE 'weekday' END AS day_type, electricity_total AS y
    FROM merged_daily_dataset WHERE electricity_total IS NOT NULL AND is_weekend IS NOT NULL
), g AS (
    SELECT meter_id, day_type, count(*) AS n, stddev_samp(y) AS s, min(y) AS mn, max(y) AS mx
    FROM v GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(y) > 0
), h AS (SELECT *, s * pow(n, -0.2) AS h FROM g),
grid AS (
    SELECT meter_id, day_type, n, h, point,
           (mn - 2 * h) + ((mx + 2 * h) - (mn - 2 * h)) * point / 99.0 AS x
    FROM h, (SELECT unnest(range(100)) AS point)
)
SELECT grid.meter_id, grid.day_type, CAST(point AS INTEGER) AS point, x,
       sum(exp(-0.5 * pow((x - v.y) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON grid.meter_id = v.meter_id AND grid.day_type = v.day_type
GROUP BY grid.meter_id, grid.day_type, point, x, n, h
