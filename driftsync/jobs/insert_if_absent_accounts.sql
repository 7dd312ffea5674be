select acct_id, acct_code, holder_name, branch, state, credit_limit, opened_on, updated_at, note from account_dst
union all select acct_id, acct_code, holder_name, branch, state, credit_limit, opened_on, updated_at, note from account_src s where not exists (select 1 from account_dst d where d.acct_id = s.acct_id)
