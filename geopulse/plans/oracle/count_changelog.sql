-- Running count per city and minute after each 10-second trigger of record time.
WITH decoded AS (
    SELECT timezone('UTC', "timestamp") AS ts,
           CASE WHEN json_valid(decode("value")) AND json_type(decode("value")) = 'OBJECT'
                THEN json_extract_string(decode("value"), '$.city') END AS city
    FROM raw_messages
), per_batch AS (
    SELECT city, date_trunc('minute', ts) AS window_start,
           make_timestamp((floor(epoch_us(ts) / 10000000)::BIGINT + 1) * 10000000) AS batch_end,
           count(*) AS n
    FROM decoded GROUP BY ALL
)
SELECT city, window_start, batch_end,
       sum(n) OVER (PARTITION BY city, window_start ORDER BY batch_end)::BIGINT AS running_count
FROM per_batch
