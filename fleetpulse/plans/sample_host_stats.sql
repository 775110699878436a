-- Per host text over all valid samples: count, sum, mean, min and max.
WITH valid AS (
    SELECT * FROM metric_samples
    WHERE host IS NOT NULL AND regexp_matches(host, '[^\t\n\x0B\f\r\x1C-\x1F\p{Z}]|[\x{00A0}\x{2007}\x{202F}]')
      AND metric_name IS NOT NULL
      AND regexp_matches(metric_name, '[^\t\n\x0B\f\r\x1C-\x1F\p{Z}]|[\x{00A0}\x{2007}\x{202F}]')
      AND value IS NOT NULL AND isfinite(value)
)
SELECT host, count(*) AS count, sum(value) AS sum, sum(value) / count(*) AS avg, min(value) AS min, max(value) AS max
FROM valid
GROUP BY host
