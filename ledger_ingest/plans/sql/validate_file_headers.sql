WITH h AS (SELECT file_name, string_split(line, ',') AS header FROM txn_landing WHERE line_no = 1),
d AS (SELECT ['transaction_id', 'account_id', 'bsb', 'account_number', 'transaction_date', 'amount',
              'transaction_type', 'merchant_name', 'merchant_category', 'merchant_state', 'description',
              'balance_after', 'channel', 'status'] AS declared),
c AS (
  SELECT file_name,
         list_filter(list_filter(declared, lambda x: x <> 'status'), lambda x: NOT list_contains(header, x)) AS missing,
         list_filter(header, lambda x, i: NOT list_contains(declared, x) OR list_position(header, x) <> i) AS unknown,
         list_contains(header, 'status') AS has_status
  FROM h, d)
SELECT file_name, len(missing) = 0 AND len(unknown) = 0 AS valid, missing, unknown, has_status FROM c
