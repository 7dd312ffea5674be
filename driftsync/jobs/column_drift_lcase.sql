with excl as (select lower(table_schema) ls, lower(table_name) lt from sync_plan where excluded),
scoped as (select * from source_table_catalog s where not exists (select 1 from excl x where x.ls = lower(s.table_schema) and x.lt = lower(s.table_name))),
missing as (select distinct table_schema, table_name from scoped s
  where not exists (select 1 from dest_table_catalog d where lower(d.table_schema) = lower(s.table_schema) and lower(d.table_name) = lower(s.table_name))),
compared as (select table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from source_column_catalog c
  where not exists (select 1 from excl x where x.ls = lower(c.table_schema) and x.lt = lower(c.table_name))
    and not exists (select 1 from missing m where lower(m.table_schema) = lower(c.table_schema) and lower(m.table_name) = lower(c.table_name)))
select distinct table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from compared s
where not exists (
  select 1 from dest_column_catalog d
  where lower(d.table_schema) = lower(s.table_schema) and lower(d.table_name) = lower(s.table_name) and lower(d.column_name) = lower(s.column_name)
    and d.ordinal_position = s.ordinal_position and d.column_type = s.column_type and d.column_key = s.column_key
    and d.column_default is not distinct from s.column_default)
