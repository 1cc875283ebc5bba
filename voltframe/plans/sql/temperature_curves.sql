-- needs: merged_daily_dataset, temperature_linear_fit, temperature_quadratic_fit, balance_point_search
WITH rng AS (
    SELECT meter_id, min(tavg) AS lo, max(tavg) AS hi FROM merged_daily_dataset
    WHERE tavg IS NOT NULL AND electricity_total IS NOT NULL GROUP BY 1
), grid AS (
    SELECT meter_id, point, lo + (hi - lo) * point / 99.0 AS t FROM rng, (SELECT unnest(range(100)) AS point)
)
SELECT g.meter_id, 'linear' AS model, CAST(point AS INTEGER) AS point, t, l.intercept + l.slope * t AS fitted
FROM grid g JOIN temperature_linear_fit l ON g.meter_id = l.meter_id
UNION ALL
SELECT g.meter_id, 'quadratic', CAST(point AS INTEGER), t, q.a + q.b * t + q.c * t * t
FROM grid g JOIN temperature_quadratic_fit q ON g.meter_id = q.meter_id
UNION ALL
SELECT g.meter_id, 'degree_day', CAST(point AS INTEGER), t,
       b.base_load + b.heating_slope * greatest(b.base - t, 0) + b.cooling_slope * greatest(t - b.base, 0)
FROM grid g JOIN balance_point_search b ON g.meter_id = b.meter_id
