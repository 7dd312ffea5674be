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
)
select table_schema, table_name from writable w
where not exists (select 1 from sync_log l where l.run_id = (select max(run_id) from sync_log) and l.status = 'committed'
                  and l.table_schema = w.table_schema and l.table_name = w.table_name)
order by table_schema, table_name
