select d as date_column, dayname(d) as day_name, cast(dayofweek(d) + 1 as integer) as day_of_week, cast((dayofyear(d) - isodow(d) + 10) // 7 as integer) as week,
       cast(day(d) as integer) as day, cast(month(d) as integer) as month, cast(year(d) as integer) as year,
       (select count(*) from ledger_src l where l.posted_on = d) as lines
from (select date_column as d from (select cast(date '2023-01-01' + cast(i as integer) as date) as date_column from range(365) t(i)))
