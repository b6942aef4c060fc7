-- The non-empty lines of every delivery as fields (null if badly quoted), beside those of its header.
WITH files AS (
    SELECT file_id, layout, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM delivered_files
), lines AS (
    SELECT file_id, layout, unnest(texts) AS line, unnest(range(1, len(texts) + 1))::INTEGER AS line_no FROM files
), split_lines AS (
    SELECT *, CASE WHEN layout = 'wide' THEN string_split(line, ';')
                   WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
                   THEN [if(field[1] = '"', replace(field[2:-3], '""', '"'), field[1:-2])
                         FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),')] END AS fields
    FROM lines
    WHERE line <> ''
), headed AS (
    SELECT *, first_value(fields) OVER own_file AS names, row_number() OVER own_file = 1 AS is_header
    FROM split_lines
    WINDOW own_file AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT *, coalesce(if(layout = 'wide', len(names) = 12 AND len([name FOR name IN names IF name = 'stn']) = 1,
                      list_sort([name FOR name IN names IF name IN ('Datum', 'Standort', 'Parameter', 'Einheit',
                          'Wert')])
                          = list_sort(['Datum', 'Standort', 'Parameter', 'Einheit', 'Wert'])), false) AS header_fits
FROM headed
