SELECT account_id, event_time, event_date, event_name, reason, item_list, paid_amount, ingested_at
FROM game_events
WHERE account_id IS NOT NULL AND event_time IS NOT NULL AND event_date IS NOT NULL AND event_name IS NOT NULL
