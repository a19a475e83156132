-- Messages per city in five-minute windows sliding by one minute.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT city, s AS window_start, s + INTERVAL 5 MINUTE AS window_end, count(*) AS ratings FROM (
    SELECT city, date_trunc('minute', ts) - INTERVAL (k) MINUTE AS s FROM d, range(5) AS t(k))
GROUP BY ALL
