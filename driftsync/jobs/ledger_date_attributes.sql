select posted_on, dayname(posted_on) as day_name, cast(dayofweek(posted_on) + 1 as integer) as day_of_week,
       cast((dayofyear(posted_on) - isodow(posted_on) + 10) // 7 as integer) as week_of_year, cast(isoyear(posted_on) * 100 + week(posted_on) as integer) as year_week,
       greatest(cast(posted_on - cast(isodow(posted_on) - 1 as integer) as date), make_date(year(posted_on), 1, 1)) as week_start,
       least(cast(posted_on - cast(isodow(posted_on) - 1 as integer) + 6 as date), make_date(year(posted_on), 12, 31)) as week_end
from (select distinct posted_on from ledger_src)
