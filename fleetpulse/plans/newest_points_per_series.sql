-- The twenty newest stored server points of each (host, status), ranked newest first.
WITH stored AS (
    SELECT * FROM point_writes
    WHERE measurement = 'server_metrics'
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
), ranked AS (
    SELECT host, status, CAST(row_number() OVER (PARTITION BY host, status ORDER BY time DESC) AS INTEGER) AS rank,
           time, avg, min, max, count
    FROM stored
)
SELECT * FROM ranked WHERE rank <= 20
