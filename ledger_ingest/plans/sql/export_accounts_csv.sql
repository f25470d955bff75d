WITH f AS (
  SELECT account_id,
         list_transform([account_id, customer_id, bsb, account_number, account_type,
                         strftime(open_date, '%Y-%m-%d'), CAST(balance AS VARCHAR), CAST(credit_limit AS VARCHAR),
                         strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')],
                        lambda v: CASE WHEN v IS NULL THEN ''
                                       WHEN regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
                                       ELSE v END) AS fields
  FROM acct_master)
SELECT CAST(1 AS BIGINT) AS record_no,
       'account_id,customer_id,bsb,account_number,account_type,open_date,balance,credit_limit,loaded_at' AS record
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY account_id NULLS FIRST), array_to_string(fields, ',') FROM f
