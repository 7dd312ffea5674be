select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no, (entry_id is null or line_no is null) as quarantined from ledger_src
