with counted as (
  select desk_id, acct_id, visited_at, minutes, remark, greatest(sum(s), sum(d)) as n
  from (select *, 1 as s, 0 as d from desk_visit_src union all select *, 0, 1 from desk_visit_dst) v
  group by all
),
visits as (select desk_id, acct_id, visited_at, minutes, remark from (select *, unnest(range(cast(n as bigint))) as copy from counted) c)
select * from visits
