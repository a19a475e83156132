-- Each alert with the ratings of its city and minute, and the movie that drew most of them.
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("value") AS v FROM aggregate_messages
), d AS (
    SELECT "partition", "offset", ts,
           json_extract_string(o, '$.window_start') AS window_start,
           json_extract_string(o, '$.window_end') AS window_end,
           json_extract_string(o, '$.city') AS city,
           CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS rpm
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
), q AS (
    SELECT *, row_number() OVER (PARTITION BY city, window_start ORDER BY ts, rpm, "partition", "offset") AS rn
    FROM d WHERE rpm > 20 AND city IS NOT NULL AND city <> 'Unknown'
), s AS (
    SELECT *, CASE WHEN regexp_full_match(window_start,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', TRY_CAST(window_start AS TIMESTAMPTZ)) END AS start_ts
    FROM q WHERE rn = 1
), r AS (
    SELECT timezone('UTC', "timestamp") AS rated_at,
           CASE WHEN json_valid(decode("value")) AND json_type(decode("value")) = 'OBJECT' THEN decode("value") END AS o
    FROM raw_messages
), matched AS (
    SELECT s.city, s.window_start, json_extract_string(o, '$.movieId') AS movie
    FROM s JOIN r ON json_extract_string(o, '$.city') = s.city AND rated_at >= start_ts AND rated_at < start_ts + INTERVAL 1 MINUTE
), movies AS (
    SELECT *, row_number() OVER (PARTITION BY city, window_start ORDER BY movie IS NULL, n DESC, movie) AS rn
    FROM (SELECT city, window_start, movie, count(*) AS n FROM matched GROUP BY ALL)
), found AS (
    SELECT city, window_start, sum(n)::BIGINT AS messages, count(movie) AS distinct_movies,
           max(movie) FILTER (rn = 1) AS top_movie, coalesce(max(n) FILTER (rn = 1 AND movie IS NOT NULL), 0) AS top_movie_messages
    FROM movies GROUP BY ALL
)
SELECT s.city, s.window_start, s.rpm AS alert_count, coalesce(messages, 0) AS messages, coalesce(distinct_movies, 0) AS distinct_movies,
       top_movie, coalesce(top_movie_messages, 0) AS top_movie_messages
FROM s LEFT JOIN found f ON f.city = s.city AND f.window_start IS NOT DISTINCT FROM s.window_start
