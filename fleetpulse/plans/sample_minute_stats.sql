-- Per host text and epoch-aligned minute of the sample timestamp (epoch ms, UTC): count, sum, min,
-- max and mean of valid samples. A label is present when it has a character that is not white space
-- in Java's sense (separators other than no-break spaces, tab to carriage return, 0x1C to 0x1F).
WITH valid AS (
    SELECT * FROM metric_samples
    WHERE host IS NOT NULL AND regexp_matches(host, '[^\t\n\x0B\f\r\x1C-\x1F\p{Z}]|[\x{00A0}\x{2007}\x{202F}]')
      AND metric_name IS NOT NULL
      AND regexp_matches(metric_name, '[^\t\n\x0B\f\r\x1C-\x1F\p{Z}]|[\x{00A0}\x{2007}\x{202F}]')
      AND value IS NOT NULL AND isfinite(value)
      AND timestamp IS NOT NULL
), timed AS (
    SELECT host, value, CAST(floor(timestamp / 60000.0) AS BIGINT) * 60 AS w FROM valid
)
SELECT host, to_timestamp(w) AS window_start, to_timestamp(w + 60) AS window_end,
       count(*) AS count, sum(value) AS sum, min(value) AS min, max(value) AS max,
       sum(value) / count(*) AS avg
FROM timed
GROUP BY host, w
