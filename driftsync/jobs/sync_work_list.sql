with scoped as (
  select * from source_table_catalog s
  where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = s.table_schema and x.table_name = s.table_name)
),
missing as (
  select distinct table_schema, table_name from scoped s
  where not exists (select 1 from dest_table_catalog d where d.table_schema = s.table_schema and d.table_name = s.table_name)
),
writable as (
  select distinct table_schema, table_name from scoped s
  where table_type = 'BASE TABLE'
    and not exists (select 1 from missing m where m.table_schema = s.table_schema and m.table_name = s.table_name)
),
pk as (select table_schema, table_name, list(column_name order by ordinal_position) as k from source_column_catalog where column_key = 'PRI' group by 1, 2)
select w.table_schema, w.table_name,
       coalesce(p.key_columns, pk.k, cast([] as varchar[])) as key_columns,
       coalesce(p.conflict, 'overwrite') as conflict,
       p.order_column
from writable w
left join sync_plan p on p.table_schema = w.table_schema and p.table_name = w.table_name
left join pk on pk.table_schema = w.table_schema and pk.table_name = w.table_name
