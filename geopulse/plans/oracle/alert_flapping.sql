-- Windows that alert again, each alert at the first qualifying message over 20 minutes after the last one.
WITH RECURSIVE m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM aggregate_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.window_start') AS window_start,
           json_extract_string(o, '$.window_end') AS window_end,
           json_extract_string(o, '$.city') AS city,
           CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS rpm
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
), q AS (
    SELECT DISTINCT city, window_start, ts FROM d WHERE rpm > 20 AND city IS NOT NULL AND city <> 'Unknown'
), a AS (
    SELECT city, window_start, min(ts) AS ts FROM q GROUP BY city, window_start
    UNION ALL
    SELECT city, window_start, following FROM (
        SELECT a.city, a.window_start, min(q.ts) AS following
        FROM a JOIN q ON q.city = a.city AND q.window_start IS NOT DISTINCT FROM a.window_start
                     AND q.ts > a.ts + INTERVAL 20 MINUTE
        GROUP BY a.city, a.window_start, a.ts)
), latest AS (
    SELECT city, window_start, max(ts) AS ts FROM q GROUP BY city, window_start
)
SELECT a.city, a.window_start, count(*) AS alerts, min(a.ts) AS first_alert, max(a.ts) AS last_alert,
       (epoch_us(max(l.ts)) - epoch_us(min(a.ts))) / 2e6 AS needed_delay_seconds
FROM a JOIN latest l ON l.city = a.city AND l.window_start IS NOT DISTINCT FROM a.window_start
GROUP BY a.city, a.window_start HAVING count(*) > 1
