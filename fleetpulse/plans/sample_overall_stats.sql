-- One accumulator over all valid samples, zeros when there are none.
WITH valid AS (
    SELECT * FROM metric_samples
    WHERE host IS NOT NULL AND regexp_matches(host, '[^\t\n\x0B\f\r\x1C-\x1F\p{Z}]|[\x{00A0}\x{2007}\x{202F}]')
      AND metric_name IS NOT NULL
      AND regexp_matches(metric_name, '[^\t\n\x0B\f\r\x1C-\x1F\p{Z}]|[\x{00A0}\x{2007}\x{202F}]')
      AND value IS NOT NULL AND isfinite(value)
)
SELECT count(*) AS count, coalesce(sum(value), 0.0) AS sum,
       coalesce(sum(value) / nullif(count(*), 0), 0.0) AS avg,
       coalesce(min(value), 0.0) AS min, coalesce(max(value), 0.0) AS max
FROM valid
