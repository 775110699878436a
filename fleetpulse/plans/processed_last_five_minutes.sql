-- Sum of the running count field per (host, status) over stored server points in [11:55, 12:00) UTC.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
)
SELECT host, status, CAST(sum(count) AS BIGINT) AS total
FROM stored
WHERE time >= TIMESTAMPTZ '2026-03-02 11:55:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
GROUP BY host, status
