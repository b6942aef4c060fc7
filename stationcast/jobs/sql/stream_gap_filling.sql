-- The repaired hourly series with the number of values made up in each row.
SELECT *
FROM clean_export JOIN (
    SELECT station, ts, (count(cleaned) - count(raw))::INTEGER AS filled FROM filled_export_cells GROUP BY ALL
) USING (station, ts)
