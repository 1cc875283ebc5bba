-- needs: merged_daily_dataset
WITH d AS (
    SELECT meter_id, tavg, electricity_total AS y FROM merged_daily_dataset
    WHERE tavg IS NOT NULL AND electricity_total IS NOT NULL
), s AS (SELECT meter_id, min(tavg) AS lo0, max(tavg) AS hi0 FROM d GROUP BY 1 HAVING max(tavg) > min(tavg)),
b AS (
    SELECT d.meter_id, lo0, hi0, y,
           CAST(least(greatest(ceil((tavg - lo0) / ((hi0 - lo0) / 10)), 1), 10) AS INTEGER) AS bin
    FROM d JOIN s ON d.meter_id = s.meter_id
)
SELECT meter_id, bin,
       CASE WHEN bin = 1 THEN lo0 - 0.001 * (hi0 - lo0) ELSE lo0 + (bin - 1) * (hi0 - lo0) / 10 END AS lo,
       lo0 + bin * (hi0 - lo0) / 10 AS hi,
       ((CASE WHEN bin = 1 THEN lo0 - 0.001 * (hi0 - lo0) ELSE lo0 + (bin - 1) * (hi0 - lo0) / 10 END)
        + lo0 + bin * (hi0 - lo0) / 10) / 2 AS mid,
       CAST(count(*) AS BIGINT) AS n, avg(y) AS mean_load
FROM b GROUP BY meter_id, bin, lo0, hi0
