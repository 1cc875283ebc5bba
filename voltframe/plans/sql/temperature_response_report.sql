-- needs: temperature_linear_fit, temperature_quadratic_fit, balance_point_search
SELECT meter_id, 'linear' AS model, r2, CAST(NULL AS DOUBLE) AS vertex_or_base, CAST(NULL AS DOUBLE) AS heating_slope,
       CAST(NULL AS DOUBLE) AS cooling_slope, 2 AS n_params FROM temperature_linear_fit
UNION ALL
SELECT meter_id, 'quadratic', r2, vertex, NULL, NULL, 3 FROM temperature_quadratic_fit
UNION ALL
SELECT meter_id, 'degree_day', r2, base, heating_slope, cooling_slope, 3 FROM balance_point_search
