-- Records, unreadable records and stalls of every stage, for every hour of the whole flow.
WITH r AS (
    SELECT 'feed' AS stage, timezone('UTC', fetched_at) AS t, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END AS ok FROM feed_polls
    UNION ALL
    SELECT 'raw', timezone('UTC', "timestamp"), CASE WHEN json_valid(decode("value")) THEN json_type(decode("value")) = 'OBJECT' END FROM raw_messages
    UNION ALL
    SELECT 'aggregates', timezone('UTC', "timestamp"), CASE WHEN json_valid(decode("value")) THEN json_type(decode("value")) = 'OBJECT' END FROM aggregate_messages
    UNION ALL
    SELECT 'landed', timezone('UTC', synced_at), CASE WHEN json_valid("value") THEN json_type("value") = 'OBJECT' END FROM landed_aggregates
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(t)), date_trunc('hour', max(t)), INTERVAL 1 HOUR)) AS hour_start FROM r
), c AS (
    SELECT place, s.stage, hour_start, count(t) AS records, count(t) FILTER (WHERE NOT coalesce(ok, false)) AS unreadable, max(t) AS latest
    FROM hours CROSS JOIN (VALUES (1, 'feed'), (2, 'raw'), (3, 'aggregates'), (4, 'landed')) s(place, stage)
    LEFT JOIN r ON r.stage = s.stage AND date_trunc('hour', r.t) = hour_start
    GROUP BY ALL
)
SELECT stage, hour_start, records, unreadable, max(latest) OVER (PARTITION BY stage ORDER BY hour_start) AS last_record,
       records = 0 AND coalesce(lag(records) OVER (PARTITION BY hour_start ORDER BY place) > 0, true) AS stalled
FROM c
