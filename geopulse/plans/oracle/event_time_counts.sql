-- Ratings per city and minute of the payload's rating time.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT city, date_trunc('minute', t) AS window_start, count(*) AS ratings_per_minute FROM (
    SELECT city, CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS t FROM d)
WHERE t IS NOT NULL GROUP BY ALL
