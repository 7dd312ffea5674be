with counted as (
  select desk_id, acct_id, visited_at, minutes, remark, greatest(sum(s), sum(d)) as n
  from (select *, 1 as s, 0 as d from desk_visit_src union all select *, 0, 1 from desk_visit_dst) v
  group by all
),
visits as (select desk_id, acct_id, visited_at, minutes, remark from (select *, unnest(range(cast(n as bigint))) as copy from counted) c),
rates as (
  select desk_id, valid_from, rate from desk_rate_src
  union all select desk_id, valid_from, rate from desk_rate_dst d
  where not exists (select 1 from desk_rate_src s where s.desk_id = d.desk_id and s.valid_from = d.valid_from)
),
periods as (
  select desk_id, valid_from, cast(lead(valid_from) over (partition by desk_id order by valid_from) - interval 1 day as date) as valid_to, rate from rates
)
select p.desk_id, p.valid_from, p.valid_to, p.rate, count(v.desk_id) as visits, cast(coalesce(sum(v.minutes), 0) as bigint) as minutes
from periods p left join visits v on v.desk_id = p.desk_id and cast(v.visited_at as date) between p.valid_from and coalesce(p.valid_to, date '9999-12-31')
group by p.desk_id, p.valid_from, p.valid_to, p.rate
union all
select desk_id, null, null, null, count(*), cast(coalesce(sum(minutes), 0) as bigint) from visits v
where not exists (select 1 from periods p where p.desk_id = v.desk_id and p.valid_from <= cast(v.visited_at as date))
group by desk_id
