SELECT f.file_name, f.line_no, f.account_id, f.bsb, f.account_number,
       m.bsb AS master_bsb, m.account_number AS master_account_number
FROM txn_feed f JOIN acct_master m ON f.account_id = m.account_id
WHERE f.bsb IS DISTINCT FROM m.bsb OR f.account_number IS DISTINCT FROM m.account_number
