-- needs: merged_daily_dataset
WITH v AS (SELECT meter_id, electricity_total AS y FROM merged_daily_dataset WHERE electricity_total IS NOT NULL),
s AS (
    SELECT meter_id,
           CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo0,
           CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS hi0
    FROM v GROUP BY 1
), c AS (
    SELECT v.meter_id, least(CAST(floor((y - lo0) / ((hi0 - lo0) / 40)) AS BIGINT) + 1, 40) AS bin, count(*) AS n
    FROM v JOIN s ON v.meter_id = s.meter_id GROUP BY 1, 2
), b AS (SELECT meter_id, lo0, hi0, unnest(range(1, 41)) AS bin FROM s)
SELECT b.meter_id, CAST(b.bin AS INTEGER) AS bin, lo0 + (b.bin - 1) * (hi0 - lo0) / 40 AS lo,
       lo0 + b.bin * (hi0 - lo0) / 40 AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b LEFT JOIN c ON b.meter_id = c.meter_id AND b.bin = c.bin
