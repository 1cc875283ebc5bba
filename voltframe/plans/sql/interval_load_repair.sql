-- needs: current_readings
-- Hourly means of the plausible readings; hours between measured ones on a straight line.
WITH usable AS (
    SELECT * FROM current_readings WHERE load_mw >= 0 AND NOT isinf(load_mw)
), medians AS (
    SELECT meter_id, median(load_mw) AS typical FROM usable GROUP BY 1
), measured AS (
    SELECT meter_id, date_trunc('hour', reading_ts) AS h, avg(load_mw) AS load_mw
    FROM usable JOIN medians USING (meter_id)
    WHERE load_mw <= 4 * typical
    GROUP BY 1, 2
), gaps AS (
    SELECT *, lead(load_mw) OVER w AS next_load, coalesce(date_diff('hour', h, lead(h) OVER w), 1) AS n
    FROM measured WINDOW w AS (PARTITION BY meter_id ORDER BY h)
), hours AS (
    SELECT *, unnest(range(0, n)) AS k FROM gaps
)
SELECT meter_id, CAST(h AS TIMESTAMP) + to_hours(k) AS hour_start,
       CASE WHEN k = 0 THEN load_mw ELSE load_mw + (next_load - load_mw) * k / n END AS load_mw,
       CASE WHEN k = 0 THEN 'measured' ELSE 'estimated' END AS source
FROM hours
