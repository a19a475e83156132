-- Weekly messages per city against the previous week.
WITH r AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM raw_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.movieId') AS movieId, json_extract_string(o, '$.rating') AS rating,
           json_extract_string(o, '$.datetime') AS datetime, json_extract_string(o, '$.longitude') AS longitude,
           json_extract_string(o, '$.latitude') AS latitude, json_extract_string(o, '$.city') AS city
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM r)
)
SELECT w.city, w.week_start, w.messages, coalesce(p.messages, 0) AS previous,
       CASE WHEN coalesce(p.messages, 0) <> 0 THEN (w.messages - p.messages) / p.messages END AS change
FROM (SELECT city, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS messages FROM d GROUP BY ALL) w
LEFT JOIN (SELECT city, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS messages FROM d GROUP BY ALL) p
  ON w.city IS NOT DISTINCT FROM p.city AND p.week_start = w.week_start - INTERVAL 7 DAY
