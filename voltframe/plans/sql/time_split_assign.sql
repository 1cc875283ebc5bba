-- needs: feature_frame_build
WITH p AS (
    SELECT meter_id, date, row_number() OVER (PARTITION BY meter_id ORDER BY date) - 1 AS pos,
           count(*) OVER (PARTITION BY meter_id) AS n
    FROM feature_frame_build
)
SELECT meter_id, date, CAST(pos AS INTEGER) AS position,
       CASE WHEN pos < floor(n * CAST(0.70 AS DOUBLE)) THEN 'train'
            WHEN pos < floor(n * CAST(0.85 AS DOUBLE)) THEN 'val' ELSE 'test' END AS split
FROM p
