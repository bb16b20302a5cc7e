SELECT CAST(event_time AS DATE) AS day, count(DISTINCT account_id)::BIGINT AS active
FROM game_events WHERE event_name = 'login' GROUP BY 1
