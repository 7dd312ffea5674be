select s.date_column, (select count(*) from ledger_src l where l.posted_on = s.date_column) as lines
from (select cast(date '2023-01-01' + cast(i as integer) as date) as date_column from range(4096) t(i)) s
