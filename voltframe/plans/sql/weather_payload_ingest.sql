-- Station-day weather from usable responses (status 200 with a daily.time
-- array); each day is taken whole from the latest fetch, then the larger id.
WITH usable AS (
    SELECT payload_id, station_id, fetched_at, CAST(body AS JSON) AS j
    FROM weather_payloads
    WHERE http_status = 200 AND json_valid(body)
      AND json_type(CAST(body AS JSON), '$.daily.time') = 'ARRAY'
), arrays AS (
    SELECT payload_id, station_id, fetched_at,
           TRY_CAST(json_extract(j, '$.daily.time') AS VARCHAR[]) AS a_time,
           TRY_CAST(json_extract(j, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS a_tavg,
           TRY_CAST(json_extract(j, '$.daily.temperature_2m_max') AS DOUBLE[]) AS a_tmax,
           TRY_CAST(json_extract(j, '$.daily.temperature_2m_min') AS DOUBLE[]) AS a_tmin,
           TRY_CAST(json_extract(j, '$.daily.precipitation_sum') AS DOUBLE[]) AS a_prcp,
           TRY_CAST(json_extract(j, '$.daily.wind_speed_10m_max') AS DOUBLE[]) AS a_wspd,
           TRY_CAST(json_extract(j, '$.daily.surface_pressure_mean') AS DOUBLE[]) AS a_pres,
           TRY_CAST(json_extract(j, '$.daily.relative_humidity_2m_mean') AS DOUBLE[]) AS a_rhum,
           TRY_CAST(json_extract(j, '$.daily.sunshine_duration') AS DOUBLE[]) AS a_tsun
    FROM usable
), days AS (
    SELECT *, unnest(range(len(a_time))) AS i FROM arrays
), vals AS (
    SELECT station_id, payload_id, fetched_at, TRY_CAST(a_time[i + 1] AS DATE) AS date,
           a_tavg[i + 1] AS tavg,
           a_tmax[i + 1] AS tmax,
           a_tmin[i + 1] AS tmin,
           a_prcp[i + 1] AS prcp,
           a_wspd[i + 1] AS wspd,
           a_pres[i + 1] AS pres,
           a_rhum[i + 1] AS rhum,
           a_tsun[i + 1] AS tsun
    FROM days
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM vals WHERE date IS NOT NULL
)
SELECT station_id, date, tavg, tmax, tmin, prcp, wspd, pres, rhum, tsun
FROM ranked WHERE rn = 1
