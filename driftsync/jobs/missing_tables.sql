with scoped as (
  select * from source_table_catalog s
  where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = s.table_schema and x.table_name = s.table_name)
),
missing as (
  select distinct table_schema, table_name from scoped s
  where not exists (select 1 from dest_table_catalog d where d.table_schema = s.table_schema and d.table_name = s.table_name)
)
select * from missing order by table_schema, table_name
