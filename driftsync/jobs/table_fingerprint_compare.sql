select 'account' as table_name, (select count(*) from account_src) as src_rows, (select count(*) from account_dst) as dst_rows,
  (select count(*) from (select distinct * from account_src)) as src_distinct, (select count(*) from (select distinct * from account_dst)) as dst_distinct,
  (select count(*) from (select * from account_src except select * from account_dst)) = 0 and (select count(*) from (select * from account_dst except select * from account_src)) = 0 as identical
union all
select 'ledger', (select count(*) from ledger_src), (select count(*) from ledger_dst),
  (select count(*) from (select distinct * from ledger_src)), (select count(*) from (select distinct * from ledger_dst)),
  (select count(*) from (select * from ledger_src except select * from ledger_dst)) = 0 and (select count(*) from (select * from ledger_dst except select * from ledger_src)) = 0
