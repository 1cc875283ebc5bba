-- Every raw row with the first failing rule, or null when accepted.
WITH k AS (SELECT DISTINCT meter_id FROM meters),
r AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id, reading_ts, load_mw, quality, received_at) AS rn
    FROM meter_readings
)
SELECT r.meter_id, r.reading_ts,
       CASE WHEN isnan(r.load_mw) THEN NULL ELSE r.load_mw END AS load_mw,
       r.quality, r.received_at,
       CASE WHEN k.meter_id IS NULL THEN 'unknown_meter'
            WHEN r.load_mw IS NULL OR isnan(r.load_mw) THEN 'missing_value'
            WHEN r.load_mw < 0 THEN 'negative_value'
            WHEN r.rn > 1 THEN 'duplicate' END AS reject_reason
FROM r LEFT JOIN k ON r.meter_id = k.meter_id
