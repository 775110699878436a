-- The avg series of server points in [11:45, 12:00) UTC on 2 March 2026.
SELECT host, status, time, 'avg' AS field, avg AS value
FROM point_writes
WHERE measurement = 'server_metrics'
  AND time >= TIMESTAMPTZ '2026-03-02 11:45:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
