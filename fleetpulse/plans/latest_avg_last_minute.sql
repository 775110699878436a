-- Latest avg of each (host, status) series in [11:59, 12:00) UTC, with its colour band.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
)
SELECT host, status, time, avg AS value,
       CASE WHEN avg >= 85 THEN 'red' WHEN avg >= 75 THEN 'yellow' ELSE 'green' END AS band
FROM stored
WHERE time >= TIMESTAMPTZ '2026-03-02 11:59:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY host, status ORDER BY time DESC) = 1
