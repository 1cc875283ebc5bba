-- needs: current_readings, legacy_export_parse
SELECT meter_id, reading_ts, load_mw, 'telemetry' AS source FROM current_readings
UNION ALL
SELECT e.meter_id, e.reading_ts, e.load_mw, 'export'
FROM legacy_export_parse e
WHERE NOT EXISTS (SELECT 1 FROM current_readings c WHERE c.meter_id = e.meter_id AND c.reading_ts = e.reading_ts)
