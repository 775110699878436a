-- Samples processed per (host, status) in [11:55, 12:00) UTC, each window counted once through its last write.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
), final AS (
    SELECT * FROM stored WHERE window_start IS NULL
    UNION ALL
    SELECT * FROM stored WHERE window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, window_start ORDER BY write_seq DESC) = 1
)
SELECT host, status, CAST(sum(count) AS BIGINT) AS total
FROM final
WHERE time >= TIMESTAMPTZ '2026-03-02 11:55:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
GROUP BY host, status
