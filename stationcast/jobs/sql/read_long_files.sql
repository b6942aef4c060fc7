-- The accepted lines of the long deliveries.
WITH lines AS (
    SELECT file_id, line_no, fields[list_position(names, 'Datum')] AS time_text,
           fields[list_position(names, 'Standort')] AS station, fields[list_position(names, 'Parameter')] AS param,
           fields[list_position(names, 'Einheit')] AS unit, fields[list_position(names, 'Wert')] AS cell,
           try_strptime(time_text[1:16], '%Y-%m-%dT%H:%M') AS ts
    FROM delivered_lines
    WHERE layout = 'long' AND header_fits AND NOT is_header AND len(fields) = len(names)
)
SELECT file_id, line_no, station, ts, param, nullif(unit, '') AS unit,
       try_cast(nullif(trim(cell), 'NaN') AS DOUBLE) AS reading
FROM lines
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d[+-]\d{4}') AND time_text NOT LIKE '0000%'
  AND ts IS NOT NULL AND station <> '' AND param <> '' AND regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *|NaN|')
