-- Valid rating values per city with their share of the city's valid ratings.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT city, rating, messages, messages / sum(messages) OVER (PARTITION BY city) AS share FROM (
    SELECT city, CAST(rating AS DOUBLE) AS rating, count(*) AS messages FROM d
    WHERE rating IN ('0.5','1.0','1.5','2.0','2.5','3.0','3.5','4.0','4.5','5.0') GROUP BY ALL)
