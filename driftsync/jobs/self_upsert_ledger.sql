select action, case when action = 'unchanged' then (select count(*) from ledger_dst) else 0 end as rows
from (values ('inserted'), ('updated'), ('unchanged'), ('retained')) a(action)
