select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no, 'null_key' as reason from ledger_src where entry_id is null or line_no is null
