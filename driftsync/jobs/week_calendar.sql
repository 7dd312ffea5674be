with weeks as (
  select cast(isoyear(min(d)) * 100 + week(min(d)) as integer) as week, min(d) as start_date, max(d) as end_date
  from (select date_column as d from (select cast(date '2023-01-01' + cast(i as integer) as date) as date_column from range(365) t(i))) group by cast((dayofyear(d) - isodow(d) + 10) // 7 as integer))
select week, start_date, dayname(start_date) as start_day_name, end_date, dayname(end_date) as end_day_name,
       (select count(*) from ledger_src l where l.posted_on between start_date and end_date) as lines
from weeks
