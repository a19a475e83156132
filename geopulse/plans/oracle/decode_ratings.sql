-- Raw records decoded into six text fields plus record time.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT "partition", "offset", ts AS ingest_timestamp, movieId, rating, datetime, longitude, latitude, city FROM d
