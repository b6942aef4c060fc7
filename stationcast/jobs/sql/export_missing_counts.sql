-- Missing cells and absent hours before any repair.
SELECT station, measure, count(*) AS n_rows, count(*) - count(raw) AS missing,
       date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS absent_hours
FROM export_cells
GROUP BY ALL
