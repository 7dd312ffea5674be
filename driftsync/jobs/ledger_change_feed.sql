with resolved as (
  select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from (
    select *, row_number() over (partition by entry_id, line_no order by updated_at desc nulls last, batch_no desc nulls last, acct_id desc nulls last, posted_on desc nulls last, booked_at desc nulls last, amount desc nulls last, currency desc nulls last, memo desc nulls last, status desc nulls last) as rn
    from ledger_src where entry_id is not null and line_no is not null) where rn = 1
),
loose as (select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_src where entry_id is null or line_no is null),
upserted as (
  select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_dst d
  where not exists (select 1 from resolved r where r.entry_id = d.entry_id and r.line_no = d.line_no)
  union all select * from resolved
  union all select * from loose
),
updated as (
  select entry_id, line_no from (
    select distinct * from (select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from resolved union all select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_dst) x
    where (entry_id, line_no) in (select (entry_id, line_no) from resolved) and (entry_id, line_no) in (select (entry_id, line_no) from ledger_dst))
  group by entry_id, line_no having count(*) = 2
)
select 'insert' as change, entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from resolved r where not exists (select 1 from ledger_dst d where d.entry_id = r.entry_id and d.line_no = r.line_no)
union all select 'insert', entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from loose
union all select 'after', entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from resolved where (entry_id, line_no) in (select * from updated)
union all select 'before', entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_dst where (entry_id, line_no) in (select * from updated)
