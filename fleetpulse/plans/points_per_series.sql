-- Number of stored server points in each (host, status, field) series.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
)
SELECT host, status, field, count(*) AS points
FROM stored, (VALUES ('avg'), ('min'), ('max'), ('count')) AS f(field)
GROUP BY host, status, field
