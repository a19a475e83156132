-- Sessions per known city with gaps under two minutes and at least 20 messages.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT city, min(ts) AS session_start, max(ts) + INTERVAL 2 MINUTE AS session_end, count(*) AS messages FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 2 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY city ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM (
        SELECT city, ts, lag(ts) OVER (PARTITION BY city ORDER BY ts) AS prev FROM d
        WHERE city IS NOT NULL AND city <> 'Unknown'))
GROUP BY city, sid HAVING count(*) >= 20
