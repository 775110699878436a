-- Value and time of the newest stored server point in each (host, status, field) series.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
), newest AS (
    SELECT * FROM stored
    QUALIFY row_number() OVER (PARTITION BY host, status ORDER BY time DESC) = 1
)
SELECT host, status, field, time, value
FROM (
    SELECT host, status, 'avg' AS field, time, avg AS value FROM newest
    UNION ALL SELECT host, status, 'min', time, min FROM newest
    UNION ALL SELECT host, status, 'max', time, max FROM newest
    UNION ALL SELECT host, status, 'count', time, CAST(count AS DOUBLE) FROM newest
)
