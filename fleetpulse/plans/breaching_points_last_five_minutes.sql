-- Breaching stored server points per (host, status, field) in [11:55, 12:00) UTC on 2 March 2026,
-- one row for each of the four fields, counting every running update.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
)
SELECT host, status, field, count(*) AS points
FROM stored, (VALUES ('avg'), ('min'), ('max'), ('count')) AS f(field)
WHERE status = 'BREACH' AND time >= TIMESTAMPTZ '2026-03-02 11:55:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
GROUP BY host, status, field
