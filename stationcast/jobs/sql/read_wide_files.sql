-- The accepted lines of the wide deliveries.
WITH lines AS (
    SELECT file_id, line_no, list_position(names, 'stn') AS place, fields[place] AS station,
           fields[1:place - 1] || fields[place + 1:12] AS others,
           CASE WHEN regexp_matches(others[1], '^[0-9]{8}([01][0-9]|2[0-3])') AND others[1] NOT LIKE '0000%'
                THEN try_strptime(others[1][1:10], '%Y%m%d%H') END AS ts,
           [try_cast(nullif(trim(cell), 'NaN') AS DOUBLE) FOR cell IN others[2:]] AS numbers
    FROM delivered_lines
    WHERE layout = 'wide' AND header_fits AND NOT is_header AND len(fields) = 12
)
SELECT file_id, line_no, station, ts,
       numbers[1] AS soil_temp, numbers[2] AS radiation, numbers[3] AS pressure, numbers[4] AS air_temp,
       numbers[5] AS snow, numbers[6] AS rain, numbers[7] AS humidity, numbers[8] AS sunshine,
       numbers[9] AS wind_speed, numbers[10] AS wind_dir
FROM lines
WHERE station <> '' AND ts IS NOT NULL
  AND list_bool_and([regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *|-|NaN|') FOR cell IN others[2:]])
