WITH f AS (
  SELECT transaction_date, transaction_id,
         list_transform([transaction_id, account_id, bsb, account_number,
                         strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'), CAST(amount AS VARCHAR),
                         transaction_type, merchant_name, merchant_category, merchant_state, description,
                         CAST(balance_after AS VARCHAR), channel, status,
                         strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')],
                        lambda v: CASE WHEN v IS NULL THEN ''
                                       WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                                       ELSE v END) AS fields
  FROM txn_ledger)
SELECT CAST(1 AS BIGINT) AS record_no,
       'transaction_id,account_id,bsb,account_number,transaction_date,amount,transaction_type,merchant_name,'
       || 'merchant_category,merchant_state,description,balance_after,channel,status,loaded_at' AS record
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST), array_to_string(fields, ',') FROM f
