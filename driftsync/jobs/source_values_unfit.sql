with cells as (
  select 'core' as table_schema, 'account' as table_name, 'acct_id' as column_name, cast(acct_id as varchar) as value, false as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'acct_code' as column_name, cast(acct_code as varchar) as value, true as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'holder_name' as column_name, cast(holder_name as varchar) as value, true as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'branch' as column_name, cast(branch as varchar) as value, true as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'state' as column_name, cast(state as varchar) as value, true as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'credit_limit' as column_name, cast(credit_limit as varchar) as value, false as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'opened_on' as column_name, cast(opened_on as varchar) as value, false as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'updated_at' as column_name, cast(updated_at as varchar) as value, false as is_text from account_src
  union all select 'core' as table_schema, 'account' as table_name, 'note' as column_name, cast(note as varchar) as value, true as is_text from account_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'entry_id' as column_name, cast(entry_id as varchar) as value, false as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'line_no' as column_name, cast(line_no as varchar) as value, false as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'acct_id' as column_name, cast(acct_id as varchar) as value, false as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'posted_on' as column_name, cast(posted_on as varchar) as value, false as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'booked_at' as column_name, cast(booked_at as varchar) as value, false as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'amount' as column_name, cast(amount as varchar) as value, false as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'currency' as column_name, cast(currency as varchar) as value, true as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'memo' as column_name, cast(memo as varchar) as value, true as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'status' as column_name, cast(status as varchar) as value, true as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'updated_at' as column_name, cast(updated_at as varchar) as value, false as is_text from ledger_src
  union all select 'core' as table_schema, 'ledger' as table_name, 'batch_no' as column_name, cast(batch_no as varchar) as value, false as is_text from ledger_src
  union all select 'desk' as table_schema, 'rate' as table_name, 'desk_id' as column_name, cast(desk_id as varchar) as value, false as is_text from desk_rate_src
  union all select 'desk' as table_schema, 'rate' as table_name, 'valid_from' as column_name, cast(valid_from as varchar) as value, false as is_text from desk_rate_src
  union all select 'desk' as table_schema, 'rate' as table_name, 'rate' as column_name, cast(rate as varchar) as value, false as is_text from desk_rate_src
  union all select 'desk' as table_schema, 'rate' as table_name, 'label' as column_name, cast(label as varchar) as value, true as is_text from desk_rate_src
  union all select 'desk' as table_schema, 'rate' as table_name, 'updated_at' as column_name, cast(updated_at as varchar) as value, false as is_text from desk_rate_src
  union all select 'desk' as table_schema, 'visit' as table_name, 'desk_id' as column_name, cast(desk_id as varchar) as value, false as is_text from desk_visit_src
  union all select 'desk' as table_schema, 'visit' as table_name, 'acct_id' as column_name, cast(acct_id as varchar) as value, false as is_text from desk_visit_src
  union all select 'desk' as table_schema, 'visit' as table_name, 'visited_at' as column_name, cast(visited_at as varchar) as value, false as is_text from desk_visit_src
  union all select 'desk' as table_schema, 'visit' as table_name, 'minutes' as column_name, cast(minutes as varchar) as value, false as is_text from desk_visit_src
  union all select 'desk' as table_schema, 'visit' as table_name, 'remark' as column_name, cast(remark as varchar) as value, true as is_text from desk_visit_src
)
select c.table_schema, c.table_name, c.column_name, c.value, count(*) as rows
from cells c join (select * from column_catalog_later where server = 'dest') k using (table_schema, table_name, column_name)
where (c.value is null and k.is_nullable = 'NO')
   or (c.is_text and k.column_type similar to '(var)?char[(][0-9]+[)]'
       and length(rtrim(c.value, ' ')) > try_cast(regexp_extract(k.column_type, '[0-9]+') as integer))
   or (c.is_text and k.column_type = 'text' and strlen(rtrim(c.value, ' ')) > 65535)
group by all
