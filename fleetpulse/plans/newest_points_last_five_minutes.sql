-- The twenty newest stored server points of each (host, status) in [11:55, 12:00) UTC.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
)
SELECT host, status, time, avg, min, max, count
FROM stored
WHERE time >= TIMESTAMPTZ '2026-03-02 11:55:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY host, status ORDER BY time DESC) <= 20
