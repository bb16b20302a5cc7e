logins AS (
    SELECT account_id, event_time FROM game_events
    WHERE event_name = 'login'
      AND event_time BETWEEN TIMESTAMP '{as_of}' - INTERVAL 24 HOUR AND TIMESTAMP '{as_of}'
),
first_logins AS (
    SELECT account_id, CAST(min(event_time) AS DATE) AS login_date FROM logins GROUP BY account_id
),
tenured AS (
    SELECT f.account_id, f.login_date FROM first_logins f JOIN accounts a USING (account_id)
    WHERE a.registered_at IS NOT NULL AND f.login_date - CAST(a.registered_at AS DATE) >= 7
),
payers AS (
    SELECT DISTINCT account_id FROM game_events
    WHERE event_name = 'order_finish' AND event_date >= DATE '{since}' AND event_time <= TIMESTAMP '{as_of}'
),
expired AS (
    SELECT account_id, claimed_on FROM ledger
    WHERE claimed_on IS NULL OR DATE '{as_of_date}' - claimed_on <= 7
),
refreshed AS (
    SELECT e.account_id, coalesce(e.claimed_on, t.login_date) AS claimed_on
    FROM expired e LEFT JOIN tenured t USING (account_id)
),
cooled AS (
    SELECT * FROM tenured WHERE account_id NOT IN (SELECT account_id FROM refreshed)
),
built_audience AS (
    SELECT account_id FROM cooled WHERE account_id NOT IN (SELECT account_id FROM payers)
)
