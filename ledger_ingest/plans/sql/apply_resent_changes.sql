WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM txn_feed
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
    AND transaction_date IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL),
j AS (
  SELECT l.transaction_id, l.loaded_at, s.transaction_id IS NOT NULL AND (
           (l.account_id, l.bsb, l.account_number, l.transaction_date, l.amount, l.transaction_type)
             IS DISTINCT FROM (s.account_id, s.bsb, s.account_number, s.transaction_date, s.amount, s.transaction_type)
           OR l.merchant_name IS DISTINCT FROM s.merchant_name OR l.merchant_category IS DISTINCT FROM s.merchant_category
           OR l.merchant_state IS DISTINCT FROM s.merchant_state OR l.description IS DISTINCT FROM s.description
           OR l.balance_after IS DISTINCT FROM s.balance_after OR l.channel IS DISTINCT FROM s.channel
           OR l.status IS DISTINCT FROM s.status) AS replaced, l, s
  FROM txn_ledger l LEFT JOIN s ON s.transaction_id = l.transaction_id AND s.rn = 1)
SELECT transaction_id,
       CASE WHEN replaced THEN s.account_id ELSE l.account_id END AS account_id,
       CASE WHEN replaced THEN s.bsb ELSE l.bsb END AS bsb,
       CASE WHEN replaced THEN s.account_number ELSE l.account_number END AS account_number,
       CASE WHEN replaced THEN s.transaction_date ELSE l.transaction_date END AS transaction_date,
       CASE WHEN replaced THEN s.amount ELSE l.amount END AS amount,
       CASE WHEN replaced THEN s.transaction_type ELSE l.transaction_type END AS transaction_type,
       CASE WHEN replaced THEN s.merchant_name ELSE l.merchant_name END AS merchant_name,
       CASE WHEN replaced THEN s.merchant_category ELSE l.merchant_category END AS merchant_category,
       CASE WHEN replaced THEN s.merchant_state ELSE l.merchant_state END AS merchant_state,
       CASE WHEN replaced THEN s.description ELSE l.description END AS description,
       CASE WHEN replaced THEN s.balance_after ELSE l.balance_after END AS balance_after,
       CASE WHEN replaced THEN s.channel ELSE l.channel END AS channel,
       CASE WHEN replaced THEN s.status ELSE l.status END AS status,
       CASE WHEN replaced THEN TIMESTAMP '2025-01-01 00:00:00' ELSE loaded_at END AS loaded_at,
       replaced
FROM j
