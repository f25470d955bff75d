SELECT t.transaction_id, t.account_id, t.transaction_date,
       CAST(coalesce(m.balance, 0) + sum(CASE WHEN upper(trim(t.transaction_type)) = 'CREDIT' THEN t.amount ELSE -t.amount END)
            OVER (PARTITION BY t.account_id ORDER BY t.transaction_date, t.transaction_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(12,2)) AS running_balance
FROM txn_ledger t LEFT JOIN acct_master m ON m.account_id = t.account_id
