-- Messages per city and one-minute window of record time, with the changelog key and value.
WITH decoded AS (
    SELECT timezone('UTC', "timestamp") AS ts,
           CASE WHEN json_valid(decode("value")) AND json_type(decode("value")) = 'OBJECT'
                THEN json_extract_string(decode("value"), '$.city') END AS city
    FROM raw_messages
), counted AS (
    SELECT city, date_trunc('minute', ts) AS window_start, count(*) AS ratings_per_minute
    FROM decoded GROUP BY ALL
)
SELECT city, window_start, window_start + INTERVAL 1 MINUTE AS window_end, ratings_per_minute,
       concat_ws('|', city, strftime(window_start, '%Y-%m-%d %H:%M:%S')) AS "key",
       CASE WHEN city IS NULL
            THEN json_object('window_start', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
                             'window_end', strftime(window_start + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%S.000Z'),
                             'ratings_per_minute', ratings_per_minute)
            ELSE json_object('window_start', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
                             'window_end', strftime(window_start + INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%S.000Z'),
                             'city', city, 'ratings_per_minute', ratings_per_minute) END::VARCHAR AS "value"
FROM counted
