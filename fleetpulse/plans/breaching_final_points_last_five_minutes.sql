-- As the breach count, over only the last write of each (host, window_start); points without a
-- window_start all count.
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
SELECT host, status, field, count(*) AS points
FROM final, (VALUES ('avg'), ('min'), ('max'), ('count')) AS f(field)
WHERE status = 'BREACH' AND time >= TIMESTAMPTZ '2026-03-02 11:55:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
GROUP BY host, status, field
