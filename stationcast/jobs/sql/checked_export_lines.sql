-- Every export line with its hour, its cells as numbers, and the reason for rejecting it, if any.
WITH lines AS (
    SELECT line_id, station, time_text,
           [soil_temp, radiation, pressure, air_temp, snow, rain, humidity, sunshine, wind_speed, wind_dir] AS cells,
           CASE WHEN regexp_matches(time_text, '^[0-9]{8}([01][0-9]|2[0-3])') AND time_text NOT LIKE '0000%'
                THEN try_strptime(time_text[1:10], '%Y%m%d%H') END AS ts,
           list_position([regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *|-|NaN|') FOR cell IN cells], false) AS bad
    FROM station_export
)
SELECT *, [try_cast(nullif(trim(cell), 'NaN') AS DOUBLE) FOR cell IN cells] AS numbers,
       CASE WHEN coalesce(station, '') = '' THEN 'no_station'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN bad IS NOT NULL THEN 'bad_number' END AS reason
FROM lines
