SELECT count(*) AS rows,
       count(*) - count(DISTINCT transaction_id)
         - CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_ids,
       count(*) FILTER (WHERE transaction_id IS NULL OR account_id IS NULL OR bsb IS NULL OR account_number IS NULL
                        OR transaction_date IS NULL OR amount IS NULL OR transaction_type IS NULL) AS missing_required,
       count(*) FILTER (WHERE length(transaction_id) > 36 OR length(account_id) > 20 OR length(bsb) > 7
                        OR length(account_number) > 10 OR length(transaction_type) > 20 OR length(merchant_name) > 100
                        OR length(merchant_category) > 50 OR length(merchant_state) > 3 OR length(channel) > 20
                        OR length(status) > 20) AS over_length,
       count(*) FILTER (WHERE transaction_date > loaded_at) AS dated_after_load
FROM txn_ledger
