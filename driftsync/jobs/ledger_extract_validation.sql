with b as (select batch_no, count(*) as rows, count(*) filter (where entry_id is null or line_no is null) as null_key_rows from ledger_src group by 1),
dup as (select batch_no, sum(n - 1) as duplicate_rows from (select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no, count(*) as n from ledger_src group by all) group by 1),
late as (select r.batch_no, count(*) as late_rows from ledger_src r
         where r.entry_id is not null and r.line_no is not null
           and exists (select 1 from ledger_src o where o.entry_id = r.entry_id and o.line_no = r.line_no and o.batch_no < r.batch_no and o.updated_at > r.updated_at)
         group by 1)
select b.batch_no, b.rows, b.null_key_rows, cast(coalesce(dup.duplicate_rows, 0) as bigint) as duplicate_rows, coalesce(late.late_rows, 0) as late_rows
from b left join dup using (batch_no) left join late using (batch_no)
