-- Mean of each (host, status, field) series of stored server points per epoch-aligned minute
-- in [06:00, 12:00) UTC on 2 March 2026, stamped with the minute's end.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
      AND time >= TIMESTAMPTZ '2026-03-02 06:00:00+00' AND time < TIMESTAMPTZ '2026-03-02 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
), long AS (
    SELECT host, status, time, 'avg' AS field, avg AS value FROM stored
    UNION ALL SELECT host, status, time, 'min', min FROM stored
    UNION ALL SELECT host, status, time, 'max', max FROM stored
    UNION ALL SELECT host, status, time, 'count', CAST(count AS DOUBLE) FROM stored
)
SELECT host, status, field, to_timestamp((epoch_ms(time) // 60000) * 60 + 60) AS time, avg(value) AS value
FROM long
GROUP BY host, status, field, epoch_ms(time) // 60000
