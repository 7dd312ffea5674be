with scoped as (
  select distinct table_schema, table_name from source_table_catalog s
  where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = s.table_schema and x.table_name = s.table_name)
),
missing as (
  select table_schema, table_name from scoped s
  where not exists (select 1 from dest_table_catalog d where d.table_schema = s.table_schema and d.table_name = s.table_name)
),
compared as (
  select table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from source_column_catalog c
  where not exists (select 1 from (select table_schema, table_name from sync_plan where excluded) x where x.table_schema = c.table_schema and x.table_name = c.table_name)
    and not exists (select 1 from missing m where m.table_schema = c.table_schema and m.table_name = c.table_name)
),
drift as (
  select distinct table_schema, table_name, column_name, ordinal_position, column_type, column_key, column_default from compared s
  where not exists (
    select 1 from dest_column_catalog d
    where d.table_schema = s.table_schema and d.table_name = s.table_name and d.column_name = s.column_name
      and d.ordinal_position = s.ordinal_position and d.column_type = s.column_type and d.column_key = s.column_key
      and d.column_default is not distinct from s.column_default)
),
per_schema as (
  select s.table_schema,
         count(*) as tables,
         (select count(*) from missing m where m.table_schema = s.table_schema) as missing_tables,
         (select count(distinct r.table_name) from drift r where r.table_schema = s.table_schema) as drifted_tables,
         (select count(*) from drift r where r.table_schema = s.table_schema) as drifted_columns
  from scoped s group by s.table_schema
)
select table_schema, tables, missing_tables, drifted_tables, drifted_columns,
       missing_tables = 0 and drifted_columns = 0 as passed
from per_schema
