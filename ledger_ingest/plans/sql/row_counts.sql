SELECT t.n AS transactions, a.n AS accounts, CASE WHEN a.n > 0 THEN t.n // a.n END AS avg_per_account
FROM (SELECT count(*) AS n FROM txn_ledger) t, (SELECT count(*) AS n FROM acct_master) a
