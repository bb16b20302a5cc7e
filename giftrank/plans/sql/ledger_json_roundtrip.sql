SELECT account_id, claimed_on FROM ledger
