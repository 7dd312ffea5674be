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
)
, weeks as (
  select acct_id, currency,
         greatest(cast(date_trunc('week', posted_on) as date), make_date(year(posted_on), 1, 1)) as start_date,
         least(cast(date_trunc('week', posted_on) as date) + 6, make_date(year(posted_on), 12, 31)) as end_date,
         count(*) as lines, coalesce(sum(amount), 0) as movement
  from upserted where posted_on is not null group by all
)
select acct_id, currency, start_date, end_date, lines,
       coalesce((select sum(movement) from weeks p where p.acct_id is not distinct from w.acct_id and p.currency is not distinct from w.currency and p.start_date < w.start_date), 0) as opening,
       movement,
       (select sum(movement) from weeks p where p.acct_id is not distinct from w.acct_id and p.currency is not distinct from w.currency and p.start_date <= w.start_date) as closing
from weeks w
