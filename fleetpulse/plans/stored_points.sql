-- The points table after upserts: one row per (measurement, host, status, time),
-- every field from the write with the greatest write_seq.
SELECT measurement, host, status, time, avg, min, max, count, window_start, write_seq
FROM point_writes
QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
