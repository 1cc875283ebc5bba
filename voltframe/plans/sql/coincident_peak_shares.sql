-- needs: interval_load_repair, meter_catalog_clean
-- Zone peak hour per month with each meter's load in it and its own peak.
WITH r AS (
    SELECT zone_code, CAST(date_trunc('month', hour_start) AS DATE) AS month, meter_id, hour_start, load_mw
    FROM interval_load_repair JOIN meter_catalog_clean USING (meter_id)
), totals AS (
    SELECT zone_code, month, hour_start, sum(load_mw) AS zone_load FROM r GROUP BY ALL
), peaks AS (
    SELECT * FROM totals
    QUALIFY row_number() OVER (PARTITION BY zone_code, month ORDER BY zone_load DESC, hour_start) = 1
), parts AS (
    SELECT r.zone_code, r.month, meter_id, p.hour_start AS peak_hour, zone_load,
           coalesce(max(load_mw) FILTER (r.hour_start = p.hour_start), 0) AS meter_load, max(load_mw) AS meter_peak
    FROM r JOIN peaks p ON r.zone_code IS NOT DISTINCT FROM p.zone_code AND r.month = p.month
    GROUP BY ALL
)
SELECT zone_code, month, meter_id, peak_hour, zone_load, meter_load,
       CASE WHEN zone_load <> 0 THEN meter_load / zone_load END AS share, meter_peak,
       CASE WHEN meter_peak <> 0 THEN meter_load / meter_peak END AS coincidence
FROM parts
