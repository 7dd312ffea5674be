with versions as (
  select *, row_number() over (partition by entry_id, line_no, updated_at order by batch_no desc nulls last, acct_id desc nulls last, posted_on desc nulls last, booked_at desc nulls last, amount desc nulls last, currency desc nulls last, memo desc nulls last, status desc nulls last) as rn
  from (select * from ledger_src union all select * from ledger_dst) where line_no is not null
)
select * exclude (rn), lead(updated_at) over (partition by entry_id, line_no order by updated_at nulls first) as valid_to
from versions where rn = 1
