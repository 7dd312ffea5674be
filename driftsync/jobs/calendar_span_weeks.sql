with days as (select date_column as d from (select cast(date '2019-01-01' + cast(i as integer) as date) as date_column from range(2557) t(i))),
wk as (select cast(year(d) as integer) as year, cast((dayofyear(d) - isodow(d) + 10) // 7 as integer) as week_of_year, min(d) as start_date, max(d) as end_date, cast(count(*) as integer) as days
       from days group by 1, 2)
select year, week_of_year, cast(isoyear(start_date) * 100 + week(start_date) as integer) as year_week, start_date, end_date, days,
       (select count(*) from ledger_src l where l.posted_on between start_date and end_date) as lines
from wk
