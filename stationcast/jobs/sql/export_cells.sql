-- The hourly table with one row per cell: as delivered (raw) and with missing snow as zero (v).
SELECT *, if(measure = 'snow', coalesce(raw, 0), raw) AS v
FROM ingest_export UNPIVOT INCLUDE NULLS (
    raw FOR measure IN (soil_temp, radiation, pressure, air_temp, snow, rain, humidity, sunshine, wind_speed, wind_dir)
)
