-- Colour band of each stored server point's average: red from 85, yellow from 75, else green.
SELECT host, status, time, avg,
       CASE WHEN avg >= 85 THEN 'red' WHEN avg >= 75 THEN 'yellow' ELSE 'green' END AS band
FROM point_writes
WHERE measurement = 'server_metrics'
QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
