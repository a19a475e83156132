-- Minutes above the previous hour's mean by three population standard deviations, and at least 5.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT city, window_start, ratings_per_minute, prior_mean, prior_stddev FROM (
    SELECT *, s / 60.0 AS prior_mean, sqrt(greatest(ss / 60.0 - (s / 60.0) * (s / 60.0), 0)) AS prior_stddev FROM (
        SELECT city, window_start, ratings_per_minute,
               coalesce(sum(ratings_per_minute) OVER w, 0) AS s,
               coalesce(sum(ratings_per_minute * ratings_per_minute) OVER w, 0) AS ss
        FROM (SELECT city, date_trunc('minute', ts) AS window_start, count(*) AS ratings_per_minute FROM d
              WHERE city IS NOT NULL AND city <> 'Unknown' GROUP BY ALL)
        WINDOW w AS (PARTITION BY city ORDER BY window_start
                     RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)))
WHERE ratings_per_minute > prior_mean + 3 * prior_stddev AND ratings_per_minute >= 5
