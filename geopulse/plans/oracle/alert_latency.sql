-- Seconds from window start to alert, for alerts whose window start reads as a zoned ISO time.
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM aggregate_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.window_start') AS window_start,
           json_extract_string(o, '$.city') AS city,
           CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS rpm
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
), a AS (
    SELECT *, CASE WHEN regexp_full_match(window_start,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', TRY_CAST(window_start AS TIMESTAMPTZ)) END AS start_ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city, window_start ORDER BY ts, rpm, "partition", "offset") AS rn
        FROM d WHERE rpm > 20 AND city IS NOT NULL AND city <> 'Unknown') WHERE rn = 1
)
SELECT city, window_start, ts AS alert_time, (epoch_us(ts) - epoch_us(start_ts)) / 1e6 AS latency_seconds
FROM a WHERE start_ts IS NOT NULL
