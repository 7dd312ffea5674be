select cast(year(d) as integer) as year, cast((dayofyear(d) - isodow(d) + 10) // 7 as integer) as week_of_year, cast(isoyear(min(d)) * 100 + week(min(d)) as integer) as year_week,
       count(*) as orders, min(d) as first_day, max(d) as last_day
from (select cast(o_orderdate as date) as d from orders) group by 1, 2
