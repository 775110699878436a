-- The series rows folded back into one wide row per point.
SELECT measurement, host, status, time, avg, min, max, count
FROM point_writes
QUALIFY row_number() OVER (PARTITION BY measurement, host, status, time ORDER BY write_seq DESC) = 1
