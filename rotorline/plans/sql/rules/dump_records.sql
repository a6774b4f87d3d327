-- Dump lines other than headers and empty lines, with their typed fields if they are good.
WITH cut AS (
    SELECT export_id, line_no, line || ',' AS text,
           regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM export_lines
    WHERE line <> '' AND split_part(line, ',', 1) NOT IN ('id', '"id"')
), cells AS (
    SELECT export_id, line_no,
           len(raw) = 15 AND array_to_string(raw, ',') || ',' = text AS well_formed,
           [CASE WHEN starts_with(c, '"') THEN replace(c[2:-2], '""', '"') ELSE nullif(c, '') END
            FOR c IN raw] AS cell,
           [TRY_CAST(c AS DOUBLE) FOR c IN cell] AS number
    FROM cut
)
SELECT export_id, line_no, TRY_CAST(cell[1] AS BIGINT) AS id, cell[2] AS turbine_id,
       number[3] AS nacelle_position, number[4] AS wind_direction,
       number[5] AS ambient_air_temp, number[6] AS bearing_temp,
       number[7] AS blade_pitch_angle, number[8] AS gearbox_sump_temp,
       number[9] AS generator_speed, number[10] AS hub_speed,
       number[11] AS power, number[12] AS wind_speed,
       number[13] AS gear_temp, number[14] AS generator_temp,
       TRY_CAST(cell[15] AS TIMESTAMPTZ) AS ts,
       coalesce(
           well_formed AND id IS NOT NULL AND regexp_full_match(cell[1], '\d+')
           AND list_bool_and([
               c IS NULL
               OR regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
               FOR c IN cell[3:14]])
           AND (cell[15] IS NULL OR ts IS NOT NULL AND regexp_full_match(
               cell[15], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d')),
           false) AS good
FROM cells
