-- Mean avg per (host, status) series and minute in [11:45, 12:00) UTC, stamped with the minute's end;
-- every series with a point in range gets all fifteen minutes, empty ones null.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
), inr AS (
    SELECT * FROM stored
    WHERE time >= TIMESTAMPTZ '2026-03-02 11:45:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
), buckets AS (
    SELECT b FROM generate_series(TIMESTAMPTZ '2026-03-02 11:45:00+00', TIMESTAMPTZ '2026-03-02 11:59:00+00',
                                  INTERVAL 1 MINUTE) AS g(b)
), series AS (
    SELECT DISTINCT host, status FROM inr
), means AS (
    SELECT host, status, date_trunc('minute', time) AS b, avg(avg) AS value FROM inr GROUP BY ALL
)
SELECT s.host, s.status, k.b + INTERVAL 1 MINUTE AS time, m.value
FROM series s CROSS JOIN buckets k
LEFT JOIN means m ON m.host IS NOT DISTINCT FROM s.host AND m.status IS NOT DISTINCT FROM s.status AND m.b = k.b
