-- The Fourier sums at the bins nearest to a day and a year.
WITH numbered AS (
    SELECT station, measure, v, row_number() OVER (PARTITION BY station, measure ORDER BY ts) - 1 AS j,
           count(*) OVER (PARTITION BY station, measure) AS n
    FROM reading_features UNPIVOT (v FOR measure IN (air_temp, pressure, humidity, rain_duration, radiation, wind_x,
        wind_y))
), binned AS (
    SELECT *, unnest(['day', 'year']) AS cycle_name, floor(n / unnest([24, 24 * 365.2524])::DOUBLE + 0.5)::BIGINT AS k
    FROM numbered
)
SELECT station, measure, cycle_name, n, k,
       sqrt(sum(v * cos(2 * pi() * j * k / n)) ^ 2 + sum(v * sin(2 * pi() * j * k / n)) ^ 2) AS amplitude,
       2 * amplitude / n AS swing
FROM binned
WHERE k >= 1
GROUP BY station, measure, cycle_name, n, k
