-- include: _audience_steps
SELECT l.account_id, coalesce(l.claimed_on, t.login_date) AS claimed_on
FROM ledger l LEFT JOIN tenured t USING (account_id)
