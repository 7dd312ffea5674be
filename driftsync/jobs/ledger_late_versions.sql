select distinct entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_src r
where entry_id is not null and line_no is not null
  and exists (select 1 from ledger_src o where o.entry_id = r.entry_id and o.line_no = r.line_no
              and o.updated_at > r.updated_at and o.batch_no < r.batch_no)
