with batch as (
  select * from account_src where cast(timezone('UTC', updated_at) as date) = (select cast(timezone('UTC', max(updated_at)) as date) from account_src))
select acct_id, acct_code, holder_name, branch, state, credit_limit, opened_on, updated_at, note from batch
union all select acct_id, acct_code, holder_name, branch, state, credit_limit, opened_on, updated_at, note from account_dst d where not exists (select 1 from batch s where s.acct_id = d.acct_id)
