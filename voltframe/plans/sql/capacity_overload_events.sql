-- needs: interval_load_repair
-- Hours above the rated capacity; a run starts where the hour before is not one of them.
WITH over AS (
    SELECT h.*, m.capacity_mw, lag(hour_start) OVER (PARTITION BY meter_id ORDER BY hour_start) AS before
    FROM interval_load_repair AS h JOIN meters AS m USING (meter_id)
    WHERE m.capacity_mw > 0 AND NOT isnan(m.capacity_mw) AND h.load_mw > m.capacity_mw
), runs AS (
    SELECT *, sum(CASE WHEN before = hour_start - INTERVAL 1 HOUR THEN 0 ELSE 1 END)
                  OVER (PARTITION BY meter_id ORDER BY hour_start) AS run
    FROM over
)
SELECT meter_id, min(hour_start) AS start_hour, max(hour_start) AS end_hour, count(*) AS hours,
       count(*) FILTER (source = 'estimated') AS estimated_hours,
       first(hour_start ORDER BY load_mw DESC, hour_start) AS peak_hour, max(load_mw) AS peak_load,
       sum(load_mw - capacity_mw) AS excess
FROM runs GROUP BY meter_id, run
