-- needs: daily_load_rollup
-- Daily meter totals summed per cleaned zone code.
SELECT upper(regexp_replace(m.zone_code, '^\s+|\s+$', '', 'g')) AS zone_code, d.date,
       sum(d.electricity_total) AS zone_total,
       CAST(count(d.electricity_total) AS BIGINT) AS meters_reporting
FROM daily_load_rollup d JOIN meters m ON d.meter_id = m.meter_id
GROUP BY 1, 2
