with d as (select entry_id, line_no, acct_id, posted_on, booked_at, amount, currency, memo, status, updated_at, batch_no, count(*) as n from ledger_src where entry_id is not null and line_no is not null group by all),
k as (select entry_id, line_no, count(*) as versions, sum(n) as deliveries, max(updated_at) as top from d group by 1, 2)
select k.entry_id, k.line_no, k.versions, cast(k.deliveries as bigint) as deliveries,
       (select count(*) from d where d.entry_id = k.entry_id and d.line_no = k.line_no and d.updated_at = k.top) > 1 as tied_latest
from k where versions >= 2
