-- The typed hourly table.
SELECT * EXCLUDE (line_id) FROM stream_export_upserts
