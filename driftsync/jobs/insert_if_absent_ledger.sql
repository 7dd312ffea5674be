with earliest as (
  select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from (
    select *, row_number() over (partition by entry_id, line_no order by updated_at asc nulls first, batch_no asc nulls first, acct_id asc nulls first, posted_on asc nulls first, booked_at asc nulls first, amount asc nulls first, currency asc nulls first, memo asc nulls first, status asc nulls first) as rn
    from ledger_src where entry_id is not null and line_no is not null) where rn = 1)
select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_dst
union all select * from earliest e where not exists (select 1 from ledger_dst d where d.entry_id = e.entry_id and d.line_no = e.line_no)
union all select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_src where entry_id is null or line_no is null
