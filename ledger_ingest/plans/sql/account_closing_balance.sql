WITH t AS (
  SELECT account_id, count(*) AS transactions,
         sum(CASE WHEN upper(trim(transaction_type)) = 'CREDIT' THEN amount END) AS credits,
         sum(CASE WHEN upper(trim(transaction_type)) = 'CREDIT' THEN NULL ELSE amount END) AS debits
  FROM txn_ledger GROUP BY account_id)
SELECT coalesce(m.account_id, t.account_id) AS account_id,
       CAST(coalesce(m.balance, 0) AS DECIMAL(22,2)) AS opening,
       coalesce(t.transactions, 0) AS transactions,
       CAST(coalesce(t.credits, 0) AS DECIMAL(22,2)) AS credits,
       CAST(coalesce(t.debits, 0) AS DECIMAL(22,2)) AS debits,
       CAST(coalesce(m.balance, 0) + coalesce(t.credits, 0) - coalesce(t.debits, 0) AS DECIMAL(22,2)) AS closing
FROM acct_master m FULL OUTER JOIN t ON m.account_id = t.account_id
