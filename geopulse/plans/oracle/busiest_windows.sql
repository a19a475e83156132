-- Twenty busiest (known city, minute) windows.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT CAST(row_number() OVER (ORDER BY ratings_per_minute DESC, window_start, city) AS INTEGER) AS rank,
       city, window_start, ratings_per_minute FROM (
    SELECT city, date_trunc('minute', ts) AS window_start, count(*) AS ratings_per_minute FROM d
    WHERE city IS NOT NULL AND city <> 'Unknown' GROUP BY ALL)
ORDER BY ratings_per_minute DESC, window_start, city LIMIT 20
