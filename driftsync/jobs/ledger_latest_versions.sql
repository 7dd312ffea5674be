with resolved as (
  select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from (
    select *, row_number() over (partition by entry_id, line_no order by updated_at desc nulls last, batch_no desc nulls last, acct_id desc nulls last, posted_on desc nulls last, booked_at desc nulls last, amount desc nulls last, currency desc nulls last, memo desc nulls last, status desc nulls last) as rn
    from ledger_src where entry_id is not null and line_no is not null) where rn = 1
),
loose as (select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_src where entry_id is null or line_no is null)
select * from resolved
