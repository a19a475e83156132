-- Ten most rated movies per known city, ties by movie id text.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT city, CAST(rank AS INTEGER) AS rank, movieId, messages FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY messages DESC, movieId) AS rank FROM (
        SELECT city, movieId, count(*) AS messages FROM d
        WHERE movieId IS NOT NULL AND city IS NOT NULL AND city <> 'Unknown' GROUP BY ALL))
WHERE rank <= 10
