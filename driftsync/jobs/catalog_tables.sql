with scoped as (
  select * from source_table_catalog s
  where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = s.table_schema and x.table_name = s.table_name)
)
select distinct table_schema, table_name from scoped order by table_schema, table_name
