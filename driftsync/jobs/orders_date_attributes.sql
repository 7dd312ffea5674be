select o_orderkey, cast((dayofyear(d) - isodow(d) + 10) // 7 as integer) as week_of_year, cast(isoyear(d) * 100 + week(d) as integer) as year_week, dayname(d) as day_name, cast(dayofweek(d) + 1 as integer) as day_of_week
from (select o_orderkey, cast(o_orderdate as date) as d from orders)
