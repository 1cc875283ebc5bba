-- Hourly readings from the latest copy of each export file whose header names a meter.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, export_id DESC) AS rn
        FROM load_exports) WHERE rn = 1
), split_body AS (
    SELECT export_id, file_name, string_split(regexp_replace(body, '^' || chr(65279), ''), chr(10)) AS parts
    FROM latest
), lines AS (
    SELECT export_id, file_name, regexp_replace(unnest(parts), '\r$', '') AS line,
           generate_subscripts(parts, 1) AS pos
    FROM split_body
), nonempty AS (
    SELECT * FROM lines WHERE length(trim(line)) > 0
), heads AS (
    SELECT export_id, arg_min(line, pos) AS header, min(pos) AS first_pos FROM nonempty GROUP BY 1
), matched AS (
    SELECT h.export_id, h.first_pos, m.meter_id
    FROM heads h JOIN meters m
      ON upper(regexp_replace(regexp_extract(h.header, '^\s*Datetime\s*,\s*(.*?)_MW\s*$', 1), '^\s+|\s+$', '', 'g'))
         = upper(regexp_replace(m.meter_code, '^\s+|\s+$', '', 'g'))
), data AS (
    SELECT DISTINCT n.export_id, n.file_name, m.meter_id, n.line
    FROM nonempty n JOIN matched m ON n.export_id = m.export_id AND n.pos > m.first_pos
), fields AS (
    SELECT *, CASE WHEN strpos(line, ',') > 0 THEN trim(substr(line, 1, strpos(line, ',') - 1)) END AS stamp,
           CASE WHEN strpos(line, ',') > 0 THEN trim(substr(line, strpos(line, ',') + 1)) END AS raw
    FROM data
)
SELECT meter_id,
       CASE WHEN regexp_matches(stamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN TRY_STRPTIME(stamp, '%Y-%m-%d %H:%M:%S') END AS reading_ts,
       CASE WHEN raw IS NULL OR raw = '' OR lower(raw) = 'nan' THEN NULL ELSE TRY_CAST(raw AS DOUBLE) END AS load_mw,
       export_id, file_name
FROM fields
