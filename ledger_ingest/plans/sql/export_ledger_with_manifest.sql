WITH f AS (
  SELECT transaction_date, transaction_id, amount,
         list_transform([transaction_id, account_id, bsb, account_number,
                         strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'), CAST(amount AS VARCHAR),
                         transaction_type, merchant_name, merchant_category, merchant_state, description,
                         CAST(balance_after AS VARCHAR), channel, status,
                         strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')],
                        lambda v: CASE WHEN v IS NULL THEN ''
                                       WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                                       ELSE v END) AS fields
  FROM txn_ledger),
n AS (
  SELECT row_number() OVER (ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST) AS record_no, amount,
         array_to_string(fields, ',') || chr(13) || chr(10) AS record
  FROM f),
g AS (
  SELECT CAST((record_no - 1) // 5000 + 1 AS BIGINT) AS file_no, min(record_no) AS first_record, count(*) AS records,
         sum(amount) AS amount_total,
         'transaction_id,account_id,bsb,account_number,transaction_date,amount,transaction_type,merchant_name,'
         || 'merchant_category,merchant_state,description,balance_after,channel,status,loaded_at' || chr(13) || chr(10)
         || string_agg(record, '' ORDER BY record_no) AS content
  FROM n GROUP BY ALL)
SELECT file_no, first_record, records, amount_total, strlen(content) AS bytes, sha256(content) AS sha256 FROM g
