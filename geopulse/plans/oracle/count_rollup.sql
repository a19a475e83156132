-- Message counts by city, day and hour with subtotals.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT CASE grouping(city, date, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'city' ELSE 'all' END AS level,
       city, date, CAST(hour AS INTEGER) AS hour, count(*) AS messages
FROM (SELECT city, CAST(ts AS DATE) AS date, hour(ts) AS hour FROM d)
GROUP BY ROLLUP (city, date, hour)
