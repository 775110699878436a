-- Sum of values in each (host, status, field) series of stored server points.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
)
SELECT host, status, 'avg' AS field, sum(avg) AS total FROM stored GROUP BY host, status
UNION ALL SELECT host, status, 'min', sum(min) FROM stored GROUP BY host, status
UNION ALL SELECT host, status, 'max', sum(max) FROM stored GROUP BY host, status
UNION ALL SELECT host, status, 'count', CAST(sum(count) AS DOUBLE) FROM stored GROUP BY host, status
