-- The twenty newest stored server points of each host in [11:55, 12:00) UTC across both statuses, ranked.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
), ranked AS (
    SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY time DESC, write_seq DESC) AS INTEGER) AS rank,
           status, time, avg, min, max, count
    FROM stored
    WHERE time >= TIMESTAMPTZ '2026-03-02 11:55:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
)
SELECT * FROM ranked WHERE rank <= 20
