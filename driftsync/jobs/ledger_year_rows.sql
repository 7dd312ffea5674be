select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_src where posted_on between date '2024-01-01' and date '2024-12-31'
