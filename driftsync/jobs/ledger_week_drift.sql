with resolved as (
  select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from (
    select *, row_number() over (partition by entry_id, line_no order by updated_at desc nulls last, batch_no desc nulls last, acct_id desc nulls last, posted_on desc nulls last, booked_at desc nulls last, amount desc nulls last, currency desc nulls last, memo desc nulls last, status desc nulls last) as rn
    from ledger_src where entry_id is not null and line_no is not null) where rn = 1
),
loose as (select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_src where entry_id is null or line_no is null),
lines as (
  select posted_on, 1 as s, 0 as d from resolved union all select posted_on, 1, 0 from loose union all select posted_on, 0, 1 from ledger_dst
)
select cast(year(posted_on) as integer) as year, cast((dayofyear(posted_on) - isodow(posted_on) + 10) // 7 as integer) as week_of_year,
       cast(isoyear(min(posted_on)) * 100 + week(min(posted_on)) as integer) as year_week,
       cast(sum(s) as bigint) as source_lines, cast(sum(d) as bigint) as dest_lines, sum(s) <> sum(d) as differs
from lines group by 1, 2
