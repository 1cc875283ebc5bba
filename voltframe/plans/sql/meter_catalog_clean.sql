-- Clean meter dimension: trimmed upper-case zones, lower-case classes without
-- white space, station reference check and in-service flag.
SELECT m.meter_id, m.meter_code,
       upper(regexp_replace(m.zone_code, '^\s+|\s+$', '', 'g')) AS zone_code,
       m.station_id,
       lower(regexp_replace(m.customer_class, '\s+', '', 'g')) AS customer_class,
       m.interval_minutes, m.tz_name, m.installed_on, m.retired_on, m.capacity_mw,
       CASE WHEN s.station_id IS NOT NULL THEN 1 ELSE 0 END AS station_known,
       CASE WHEN m.retired_on IS NULL THEN 1 ELSE 0 END AS is_active
FROM meters m LEFT JOIN (SELECT DISTINCT station_id FROM weather_stations) s ON m.station_id = s.station_id
