select a.action, cast(count(m.action) as bigint) as rows
from (values ('inserted'), ('updated'), ('unchanged'), ('retained')) a(action)
left join (select case when d.acct_id is null then 'inserted' when s.acct_id is null then 'retained' else 'unchanged' end as action
     from account_src s full outer join account_dst d on s.acct_id = d.acct_id) m on m.action = a.action
group by a.action
