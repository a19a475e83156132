-- Per-minute city counts of windows starting 2024-02-10 to 2024-02-12 (UTC).
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT city, window_start, ratings_per_minute, CAST(window_start AS DATE) AS date FROM (
    SELECT city, date_trunc('minute', ts) AS window_start, count(*) AS ratings_per_minute FROM d GROUP BY ALL)
WHERE CAST(window_start AS DATE) BETWEEN DATE '2024-02-10' AND DATE '2024-02-12'
