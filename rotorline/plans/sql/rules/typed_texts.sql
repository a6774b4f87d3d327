-- The loader's verdict and typed fields for each JSON object, as it is and after repairs.
WITH cells AS (
    SELECT text, repaired, json_key, metric,
           CASE WHEN NOT repaired THEN content
                WHEN json_key = 'Timestamp' THEN regexp_replace(content, '^(.{10})T', '\1 ')
                WHEN metric IS NULL THEN content
                WHEN content NOT IN ('', 'n/a')
                THEN regexp_replace(content, '^(-?\d+),(\d+)$', '\1.\2')
           END AS content
    FROM (SELECT text, unnest([false, true]) AS repaired FROM json_texts WHERE is_object)
    LEFT JOIN json_members USING (text)
    LEFT JOIN metric_domains USING (json_key)
), judged AS (
    SELECT *, TRY_CAST(content AS DOUBLE) AS number,
           CASE WHEN metric IS NOT NULL
                THEN NOT regexp_full_match(
                    content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
                WHEN json_key = 'Timestamp' AND content IS NOT NULL
                THEN strftime(try_strptime(content, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                     IS DISTINCT FROM content
           END AS bad
    FROM cells
), objects AS (
    SELECT text, repaired,
           max(content) FILTER (json_key = 'Turbine_ID') AS turbine_id,
           max(number) FILTER (metric = 'nacelle_position') AS nacelle_position,
           max(number) FILTER (metric = 'wind_direction') AS wind_direction,
           max(number) FILTER (metric = 'ambient_air_temp') AS ambient_air_temp,
           max(number) FILTER (metric = 'bearing_temp') AS bearing_temp,
           max(number) FILTER (metric = 'blade_pitch_angle') AS blade_pitch_angle,
           max(number) FILTER (metric = 'gearbox_sump_temp') AS gearbox_sump_temp,
           max(number) FILTER (metric = 'generator_speed') AS generator_speed,
           max(number) FILTER (metric = 'hub_speed') AS hub_speed,
           max(number) FILTER (metric = 'power') AS power,
           max(number) FILTER (metric = 'wind_speed') AS wind_speed,
           max(number) FILTER (metric = 'gear_temp') AS gear_temp,
           max(number) FILTER (metric = 'generator_temp') AS generator_temp,
           max(content) FILTER (json_key = 'Timestamp' AND NOT bad) AS timestamp_text,
           CASE WHEN bool_or(bad AND metric IS NOT NULL) THEN 'bad_number'
                WHEN bool_or(bad) THEN 'bad_timestamp' END AS fault,
           string_agg(json_key, ',' ORDER BY json_key) FILTER (bad) AS bad_keys
    FROM judged GROUP BY text, repaired
)
SELECT *, timestamp_text::TIMESTAMP AS wall,
       (timestamp_text || '-06')::TIMESTAMPTZ AS standard_ts,
       (timestamp_text || '-05')::TIMESTAMPTZ AS summer_ts,
       timezone('America/Chicago', standard_ts) = wall AS fits_standard,
       timezone('America/Chicago', summer_ts) = wall AS fits_summer,
       CASE WHEN fits_summer AND NOT fits_standard THEN summer_ts ELSE standard_ts END AS ts
FROM objects
