-- Records later than each candidate watermark delay, and their share of all records.
WITH p AS (
    SELECT epoch_us(max(timezone('UTC', "timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(timezone('UTC', "timestamp")) AS late_us
    FROM raw_messages
)
SELECT CAST(d AS INTEGER) AS delay_minutes, count(*) FILTER (WHERE late_us > d * 60000000) AS late_records,
       count(*) FILTER (WHERE late_us > d * 60000000) / (SELECT count(*) FROM raw_messages) AS late_share
FROM p, (VALUES (1), (2), (5), (10), (20), (30)) AS t(d) GROUP BY d
