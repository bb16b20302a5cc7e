-- include: _cycle_steps
,
later AS (
    SELECT DISTINCT CAST(account_id AS VARCHAR) AS account_id, event_name FROM game_events
    WHERE event_time > TIMESTAMP '{as_of}' AND event_time <= TIMESTAMP '{as_of}' + INTERVAL 168 HOUR
)
SELECT t.tier, count(o.account_id) AS offered,
       count(*) FILTER (o.account_id IN (SELECT account_id FROM later WHERE event_name = 'login')) AS returned,
       count(*) FILTER (o.account_id IN (SELECT account_id FROM later WHERE event_name = 'order_finish')) AS paid
FROM (VALUES ('low'), ('medium'), ('high')) t(tier) LEFT JOIN offers o USING (tier)
GROUP BY t.tier
