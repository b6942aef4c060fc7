-- Hours with several accepted lines.
SELECT station, ts, count(*) AS n_lines, count(DISTINCT numbers) AS versions,
       min(line_id) AS first_line_id, max(line_id) AS kept_line_id
FROM checked_export_lines
WHERE reason IS NULL
GROUP BY ALL
HAVING count(*) > 1
