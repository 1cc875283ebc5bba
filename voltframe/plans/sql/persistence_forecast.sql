-- needs: feature_frame_build, time_split_assign
WITH s AS (
    SELECT f.meter_id, f.date, f.electricity_total AS truth, t.split,
           lag(f.electricity_total) OVER (PARTITION BY f.meter_id, t.split ORDER BY f.date) AS p1,
           row_number() OVER (PARTITION BY f.meter_id, t.split ORDER BY f.date) - 1 AS sp
    FROM feature_frame_build f JOIN time_split_assign t ON f.meter_id = t.meter_id AND f.date = t.date
)
SELECT meter_id, date, truth, p1 AS prev, p1 AS pred FROM s WHERE split = 'test' AND sp >= 28
