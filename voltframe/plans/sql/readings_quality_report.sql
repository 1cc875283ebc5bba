-- Per-meter profile of the raw readings; identical rows are grouped first and
-- every count is weighted by the group size.
WITH g AS (
    SELECT meter_id, reading_ts, load_mw, quality, received_at, count(*) AS c
    FROM meter_readings GROUP BY ALL
)
SELECT meter_id,
       CAST(sum(c) AS BIGINT) AS total_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(CASE WHEN load_mw IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_values,
       CAST(sum(CASE WHEN isnan(load_mw) THEN c ELSE 0 END) AS BIGINT) AS nan_values,
       CAST(sum(CASE WHEN load_mw < 0 THEN c ELSE 0 END) AS BIGINT) AS negative_values,
       CAST(sum(CASE WHEN quality = 'C' THEN c ELSE 0 END) AS BIGINT) AS corrections,
       CAST(sum(CASE WHEN quality IS NULL THEN c ELSE 0 END) AS BIGINT) AS unknown_quality,
       CAST(sum(CASE WHEN epoch(received_at)
                          - (epoch(CAST(CAST(reading_ts AS DATE) AS TIMESTAMP)) + 86400) > 48 * 3600
                     THEN c ELSE 0 END) AS BIGINT) AS late_rows,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM g GROUP BY meter_id
