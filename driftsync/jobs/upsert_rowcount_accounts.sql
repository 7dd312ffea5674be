select cast(sum(case when action = 'inserted' then 1 when action = 'updated' then 2 else 0 end) as bigint) as affected_rows
from (select case when d.acct_id is null then 'inserted' when s.acct_id is null then 'retained'
            when (s.acct_code, s.holder_name, s.branch, s.state, s.credit_limit, s.opened_on, s.updated_at, s.note)
                 is not distinct from (d.acct_code, d.holder_name, d.branch, d.state, d.credit_limit, d.opened_on, d.updated_at, d.note)
            then 'unchanged' else 'updated' end as action
     from account_src s full outer join account_dst d on s.acct_id = d.acct_id)
