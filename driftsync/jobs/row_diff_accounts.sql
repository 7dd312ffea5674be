select acct_id, acct_code, holder_name, branch, state, credit_limit, opened_on, updated_at, note from account_src except select acct_id, acct_code, holder_name, branch, state, credit_limit, opened_on, updated_at, note from account_dst
