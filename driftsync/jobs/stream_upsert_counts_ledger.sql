-- The whole extract arrives as one micro-batch (batch 0), so its counts are those of the batch upsert.
select cast(0 as bigint) as batch_id, action, rows from (
with resolved as (
  select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from (
    select *, row_number() over (partition by entry_id, line_no order by updated_at desc nulls last, batch_no desc nulls last, acct_id desc nulls last, posted_on desc nulls last, booked_at desc nulls last, amount desc nulls last, currency desc nulls last, memo desc nulls last, status desc nulls last) as rn
    from ledger_src where entry_id is not null and line_no is not null) where rn = 1
),
loose as (select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no from ledger_src where entry_id is null or line_no is null)
select a.action, cast(count(m.action) as bigint) as rows
from (values ('inserted'), ('updated'), ('unchanged'), ('retained')) a(action)
left join (select case when d.entry_id is null then 'inserted' when r.entry_id is null then 'retained'
            when (r.entry_id, r.line_no, r.acct_id, r.posted_on, r.booked_at, r.amount, r.currency, r.memo, r.status, r.updated_at, r.batch_no) is not distinct from (d.entry_id, d.line_no, d.acct_id, d.posted_on, d.booked_at, d.amount, d.currency, d.memo, d.status, d.updated_at, d.batch_no) then 'unchanged'
            else 'updated' end as action
     from resolved r full outer join ledger_dst d on r.entry_id = d.entry_id and r.line_no = d.line_no
     union all select 'inserted' from loose) m on m.action = a.action
group by a.action
)
