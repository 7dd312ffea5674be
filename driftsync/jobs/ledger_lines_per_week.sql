select cast(year(posted_on) as integer) as year, cast((dayofyear(posted_on) - isodow(posted_on) + 10) // 7 as integer) as week_of_year, cast(isoyear(min(posted_on)) * 100 + week(min(posted_on)) as integer) as year_week,
       count(*) as lines, min(posted_on) as first_day, max(posted_on) as last_day
from ledger_src group by 1, 2
