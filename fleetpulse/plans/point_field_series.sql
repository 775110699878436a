-- Each stored point as four series rows, one per field, count widened to double.
WITH stored AS (
    SELECT * FROM point_writes
    QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
)
SELECT measurement, host, status, time, field, value
FROM (
    SELECT measurement, host, status, time, 'avg' AS field, avg AS value FROM stored
    UNION ALL SELECT measurement, host, status, time, 'min', min FROM stored
    UNION ALL SELECT measurement, host, status, time, 'max', max FROM stored
    UNION ALL SELECT measurement, host, status, time, 'count', CAST(count AS DOUBLE) FROM stored
)
