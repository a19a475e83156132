-- Per-minute counts of the busiest city from 2024-02-04 14:00 to 15:00 UTC, zero for empty minutes.
WITH d AS (
    SELECT timezone('UTC', "timestamp") AS ts,
           CASE WHEN json_valid(decode("value")) AND json_type(decode("value")) = 'OBJECT'
                THEN json_extract_string(decode("value"), '$.city') END AS city
    FROM raw_messages
), busiest AS (
    SELECT city FROM d WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1
), counts AS (
    SELECT date_trunc('minute', ts) AS window_start, count(*) AS n FROM d
    WHERE city = (SELECT city FROM busiest)
      AND ts >= TIMESTAMP '2024-02-04 14:00:00' AND ts < TIMESTAMP '2024-02-04 15:00:00'
    GROUP BY 1
)
SELECT g.window_start, coalesce(c.n, 0) AS ratings_per_minute
FROM (SELECT unnest(generate_series(TIMESTAMP '2024-02-04 14:00:00', TIMESTAMP '2024-02-04 14:59:00',
                                    INTERVAL 1 MINUTE)) AS window_start) g
LEFT JOIN counts c USING (window_start)
