-- Changelog updates per city and day, those published after the window ended, and the longest delay.
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM aggregate_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.window_start') AS window_start,
           json_extract_string(o, '$.window_end') AS window_end,
           json_extract_string(o, '$.city') AS city,
           CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS rpm
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
)
SELECT city, CAST(ts AS DATE) AS date, count(*) AS updates, count(*) FILTER (WHERE ts > e) AS late_updates,
       max((epoch_us(ts) - epoch_us(e)) / 1e6) FILTER (WHERE ts > e) AS max_delay_seconds
FROM (SELECT *, CASE WHEN regexp_full_match(window_end,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', TRY_CAST(window_end AS TIMESTAMPTZ)) END AS e FROM d)
WHERE city IS NOT NULL AND e IS NOT NULL GROUP BY ALL
