-- needs: merged_daily_dataset
WITH ok AS (
    SELECT meter_id FROM merged_daily_dataset GROUP BY 1
    HAVING count(*) >= 730 AND count(electricity_total) = count(*)
), d AS (
    SELECT m.meter_id, m.date, m.electricity_total AS observed,
           row_number() OVER (PARTITION BY m.meter_id ORDER BY m.date) - 1 AS pos
    FROM merged_daily_dataset m JOIN ok ON m.meter_id = ok.meter_id
), t AS (
    SELECT *, CASE WHEN count(observed) OVER w = 365 THEN avg(observed) OVER w END AS trend, pos % 365 AS phase
    FROM d WINDOW w AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
), ph AS (
    SELECT meter_id, phase, avg(observed - trend) AS pm FROM t WHERE trend IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT meter_id, phase, pm - avg(pm) OVER (PARTITION BY meter_id) AS seasonal FROM ph
)
SELECT t.meter_id, t.date, t.observed, t.trend, c.seasonal, t.observed - t.trend - c.seasonal AS residual
FROM t LEFT JOIN c ON t.meter_id = c.meter_id AND t.phase = c.phase
