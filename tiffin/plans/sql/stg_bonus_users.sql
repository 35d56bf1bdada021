SELECT * FROM staged_accounts
