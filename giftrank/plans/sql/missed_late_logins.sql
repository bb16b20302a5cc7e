WITH span AS (
    SELECT CAST(min(event_time) AS DATE) AS a, CAST(max(event_time) AS DATE) AS b
    FROM game_events WHERE event_name = 'login'
),
runs AS (
    SELECT CAST(d AS TIMESTAMP) + INTERVAL 12 HOUR AS run_at
    FROM span, generate_series(CAST(span.a AS TIMESTAMP), CAST(span.b AS TIMESTAMP), INTERVAL 1 DAY) g(d)
),
rows_in AS (
    SELECT r.run_at, e.account_id, e.ingested_at <= r.run_at AS arrived
    FROM runs r JOIN game_events e
      ON e.event_name = 'login' AND e.event_time BETWEEN r.run_at - INTERVAL 24 HOUR AND r.run_at
),
per_account AS (
    SELECT run_at, account_id, count(*) AS n, count(*) FILTER (WHERE arrived) AS arrived FROM rows_in GROUP BY ALL
)
SELECT r.run_at,
       coalesce(sum(p.n), 0)::BIGINT AS window_logins,
       coalesce(sum(p.arrived), 0)::BIGINT AS arrived_logins,
       count(p.account_id) FILTER (WHERE p.arrived = 0)::BIGINT AS accounts_missed
FROM runs r LEFT JOIN per_account p USING (run_at)
GROUP BY r.run_at
