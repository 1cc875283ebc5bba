-- Current version of each reading: distinct rows with NaN as null; where a
-- (meter, timestamp) has corrections, only the latest correction remains.
WITH base AS (
    SELECT DISTINCT meter_id, reading_ts,
           CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END AS load_mw,
           quality, received_at
    FROM meter_readings
), ranked AS (
    SELECT *,
           max(CASE WHEN quality = 'C' THEN 1 ELSE 0 END) OVER (PARTITION BY meter_id, reading_ts) AS has_c,
           row_number() OVER (PARTITION BY meter_id, reading_ts
                              ORDER BY CASE WHEN quality = 'C' THEN 1 ELSE 0 END DESC,
                                       received_at DESC, load_mw DESC NULLS LAST) AS rn
    FROM base
)
SELECT meter_id, reading_ts, load_mw, quality, received_at
FROM ranked
WHERE has_c = 0 OR rn = 1
